"""Readers and writers: Parquet tables, report deliveries, CSV, GeoJSON and archives."""
