"""Structured Streaming jobs: note ingest, upload scoring, incremental labels."""
