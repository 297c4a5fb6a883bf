"""Scalar accounting rules, built as Spark SQL expression strings over the given column expressions.

A SQL string is sent to the JVM in one call, whereas each ``Column`` operator needs several.
"""
