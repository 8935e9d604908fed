"""Built-in queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

Queries that run a job give it a new directory under ``spark.checkpoint.dir`` and return the output
written there. The ``sql`` directory holds equivalent DuckDB queries for the tests.
"""
