"""Batch jobs that change stored tables: backfills, bulk loads, imports and repairs."""
