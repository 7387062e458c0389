"""Spark SQL expression builders for use in ``selectExpr``, ``where`` and ``F.expr``.

Each builder takes column names or SQL expressions and returns a SQL expression string.
"""
