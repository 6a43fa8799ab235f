"""Readers and writers for Parquet tables, CSV exports, encoding dictionaries, models and summaries."""
