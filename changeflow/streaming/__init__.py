"""Structured Streaming jobs: publish logged changes, ingest landed loads."""
