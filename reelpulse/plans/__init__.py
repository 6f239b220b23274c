"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that wrap a streaming job replay the stored tables through that job. Any output is written
to a new directory under ``spark.checkpoint.dir``, and the result is read back from there.
"""
