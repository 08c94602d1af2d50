"""Operators for preparing text corpora, pages and embeddings for model training."""
