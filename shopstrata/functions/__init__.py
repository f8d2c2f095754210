"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or
``F.expr``. The expressions use only built-in functions, and their results do not depend on the
session time zone or ANSI mode.
"""
