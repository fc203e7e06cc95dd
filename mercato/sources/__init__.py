"""Readers and writers: landed feeds, typed file loading, semi-structured feeds, table sinks."""
