"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write data use a new folder under `spark.checkpoint.dir`; to set the output folder, call the
job in `cohortspark.plans` instead. Queries that can be expressed in plain SQL have an equivalent DuckDB
query in the adjacent `<QUERY>_SQL` constant, and the tests compare the two results.
"""
