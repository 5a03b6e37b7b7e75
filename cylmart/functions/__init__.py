"""Spark SQL expression builders shared by the jobs.

They take and return SQL strings, so they work with `selectExpr`, `where` and `spark.sql`. They use
only Spark's built-in functions, with no Python UDFs.
"""
