"""Readers and writers: Parquet tables with explicit schemas, shard files, CSV exports and versioned outputs."""
