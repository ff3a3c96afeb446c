"""Batch jobs, with one package per subject area.

Each package's modules operate on DataFrames and a warehouse. Its ``queries`` module binds them to a
dataset directory as functions of ``(spark, data_dir)``. Each ``.sql`` file is a DuckDB reference
query that defines the expected result of the query with the same name.
"""
