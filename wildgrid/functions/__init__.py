"""Scalar expressions: text parsing, projection, planar geometry, pixel arithmetic and units.

Except in ``units``, the functions take and return Spark SQL strings. Building such long
expressions from ``Column`` objects would require a JVM call for every operator.
"""
