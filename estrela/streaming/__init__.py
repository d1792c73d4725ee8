"""Structured Streaming jobs: archive ingest, running counts and upserts."""
