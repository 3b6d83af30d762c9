"""Rental market analysis jobs, built from the generic operators.

Every job is a function ``(spark, data_dir, settings)`` that returns a DataFrame. A job module's
companion ``<module>_sql`` holds the equivalent DuckDB queries, which the tests use as a reference.
"""
