"""Named queries: functions of a session and a data folder that holds the tables as ``<name>.parquet``.

A query that stands for a job runs that whole job, in a new work folder, and returns its main table. Beside
each module is a ``*_sql`` module that states the same results in DuckDB's SQL, for the tests.
"""
