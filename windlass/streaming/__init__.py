"""Structured Streaming jobs for incremental processing after a backfill."""
