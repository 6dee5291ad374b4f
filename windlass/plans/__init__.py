"""Predefined jobs and reports over a migration's tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir``
contains the tables listed in :mod:`windlass.plans.migration` and is treated as read-only: a plan
that modifies a table or ledger applies the change to a copy in the shared scratch directory.

Each module has a companion ``_sql`` module with the equivalent DuckDB queries, used by the tests.
"""
