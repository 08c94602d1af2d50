"""Incremental jobs over landed report files (Structured Streaming)."""
