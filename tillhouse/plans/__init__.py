"""The shop's batch jobs, one package per domain.

In each package, the transformations take DataFrames or stores. ``queries`` runs them on a directory
of Parquet tables, as functions of ``(spark, data_dir)``, and ``sql`` defines equivalent DuckDB queries
that the tests use as a reference.
"""
