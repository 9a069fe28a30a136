"""Entry points that run each job and report on captured data, as functions of ``(spark, data_dir)``.

A plan reads ``<data_dir>/<table>.parquet``, runs any writes or streaming queries in a new directory
under ``spark.checkpoint.dir``, and returns the result as a DataFrame. Most plans have a matching
``*_SQL`` constant with an equivalent DuckDB reference query; the tests check that both produce
the same result.
"""
