"""Scalar expression helpers shared by the jobs.

They build Spark SQL expression strings from column names or other expressions, for use in
``selectExpr``, ``where`` and ``F.expr``. The expressions run entirely in the JVM, and a long one
takes a single call from Python rather than one per operator.
"""
