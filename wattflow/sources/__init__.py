"""Readers and writers: Parquet tables, CSV reading lines, wire messages, sinks."""
