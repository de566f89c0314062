"""Structured Streaming jobs: incremental rollups, keyed ingest, daily counts and scoring."""
