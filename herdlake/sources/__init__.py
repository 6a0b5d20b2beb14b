"""Readers and writers: Parquet tables, topics, landed NDJSON folders."""
