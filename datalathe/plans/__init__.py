"""End-to-end jobs, with one package per domain.

Each job takes a SparkSession and a data directory and returns its main result. Other outputs are written to
the given directories, or to new ones under ``spark.checkpoint.dir``. Where a job can be expressed in plain SQL,
the package's ``sql`` module provides a DuckDB reference query, and the tests compare the two results.
"""
