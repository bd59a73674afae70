"""Batch jobs. Each takes a SparkSession and the input table location, and returns a DataFrame.

Jobs that write output also take a `destination`. A job module's `*_sql` counterpart computes the
same results in plain DuckDB SQL, as a reference implementation for the tests.
"""
