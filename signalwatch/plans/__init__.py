"""Batch jobs, organized by domain.

Each module defines DataFrame transformations, followed by the jobs that run them on the input
tables. A job takes ``(spark, data_dir)`` and returns its result. Jobs that write files also accept
an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Each domain's ``sql`` module provides equivalent DuckDB SQL queries as a reference for the tests.
"""
