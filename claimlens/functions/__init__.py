"""Scalar and aggregate expressions composed entirely of Spark built-ins.

Each function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. A filing has
32 measure columns; using strings sends each expression to the JVM in one call instead of one call per operator.
"""
