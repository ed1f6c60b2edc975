"""Readers and writers: the event schema, Parquet sources and table sinks."""
