"""Structured Streaming jobs: message ingest and rollup upkeep."""
