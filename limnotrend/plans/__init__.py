"""Batch jobs, one module per theme.

Each module defines its DataFrame transformations first, followed by the jobs listed in
``__all__``. A job takes a SparkSession and an input directory and returns its result. Jobs that write
output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory contains equivalent DuckDB queries that the tests use as a reference.
"""
