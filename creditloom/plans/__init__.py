"""Predefined jobs that run on a directory of the lender's Parquet tables.

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write output also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each `x_sql` module
holds the DuckDB reference queries that the tests compare against the results of module `x`.
"""
