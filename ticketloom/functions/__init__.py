"""Helpers that build scalar Spark SQL expression strings.

Each takes expressions and returns one, for use in ``selectExpr``, ``where`` or ``aliased_columns``.
A SQL string is parsed in one JVM call, whereas the ``Column`` API makes several per operator.
"""
