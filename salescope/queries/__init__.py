"""Query entry points, each called as ``query(spark, data_dir)`` on a directory of input tables.

Queries that run a job write to a temporary directory under ``spark.checkpoint.dir``. To persist a
job's output, call it from ``salescope.plans`` or ``salescope.streaming`` with your own directory.

Queries that can be expressed in SQL have a DuckDB reference implementation in an adjacent ``*_SQL``
constant. These favour readability over scalability, and the tests compare query results to them.
"""
