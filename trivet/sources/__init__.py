"""Readers and writers: Parquet tables, edge-list text, key-tab-value text, objects."""
