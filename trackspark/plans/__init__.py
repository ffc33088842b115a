"""Named queries: each takes ``(spark, data_dir)``, passes tables to a job and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` and is read-only. Queries that write use a
temporary warehouse under the session's scratch directory. Each ``*_sql`` module implements the
queries of its companion module in plain DuckDB SQL, which the tests use as a reference.
"""
