"""Readers and writers: parquet tables, text formats, warehouse tables, streams."""
