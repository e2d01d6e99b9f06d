"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

Queries that write output also accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in SQL, the ``<QUERY>_SQL`` constant next to the
function holds the equivalent DuckDB statement, and the tests compare the two results.
"""
