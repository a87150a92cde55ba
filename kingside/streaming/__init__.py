"""Structured Streaming jobs: running audits of arriving games and incremental ingest of CSV drops."""
