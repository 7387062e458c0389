"""Predefined queries that use the standard parameters.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame, where ``data_dir`` holds the tables of
:mod:`quantloom.sources.tables`. Queries that wrap a job run it in a temporary directory and return its output.
"""
