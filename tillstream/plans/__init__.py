"""Predefined jobs that run on a directory of input tables.

Each plan takes ``(spark, data_dir)``, passes the inputs to the library and returns its result.
Streaming plans process all available data and then stop. A plan that writes tables takes an
``output`` path, which defaults to a new one in the shared checkpoint directory. When rerun with the
same path, a streaming plan resumes, a backfill overwrites the affected days and a snapshot fails.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries for the tests.
"""
