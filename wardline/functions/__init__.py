"""Helpers that build scalar Spark SQL expressions as strings.

Unlike a ``Column``, a string does not require an active session. This lets the catalogue be plain
module-level data, and a table with dozens of columns takes only a few Spark calls to define. Pass
the expressions to ``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``.
"""
