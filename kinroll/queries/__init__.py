"""Entry points for all jobs and reports: ``query(spark, data_dir)`` returns a DataFrame.

The data directory is treated as read-only. A query that modifies the register writes to its own temporary
register in the shared scratch directory, so these are suitable for dry runs on production data.

Modules ending in ``_sql`` contain the DuckDB reference queries that the tests compare results against.
"""
