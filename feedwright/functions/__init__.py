"""Scalar and aggregate expressions, built as Spark SQL strings.

Each function takes SQL expressions and returns one, for use in ``selectExpr``, ``where`` or
``expr``. They use built-in functions only, never fail on invalid values, and behave the same with
ANSI mode on or off. A parser built from hundreds of these expressions needs only a few Py4J calls.
"""
