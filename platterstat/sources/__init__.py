"""Readers and writers: Parquet tables, raw CSV drops, CSV exports and the
key-value store that feeds the dashboard."""
