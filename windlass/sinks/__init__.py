"""Sinks that a load writes to: time-partitioned tables, keyed change logs and the ledger."""
