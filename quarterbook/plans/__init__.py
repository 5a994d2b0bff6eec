"""Batch jobs.

Each job takes a Spark session and the directory of input tables, and returns its result as a
DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests
use as reference implementations.
"""
