"""Readers and writers: parquet tables, headed CSV corpora, the message topic and sinks."""
