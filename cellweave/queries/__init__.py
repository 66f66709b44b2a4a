"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that write data use a new scratch workspace and return what they read back; call the jobs
directly to persist the results. Where a query can be expressed in SQL, a reference statement in the
DuckDB dialect is defined next to it, and the tests compare the two results.
"""
