"""Readers and writers: parquet tables, CSV files, CSV drops and result sinks."""
