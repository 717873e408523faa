"""Named queries over a data directory: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Queries that can be expressed in SQL
have a matching ``_SQL`` constant with an independent DuckDB reference implementation, which the tests compare against.
"""
