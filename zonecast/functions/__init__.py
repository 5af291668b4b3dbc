"""Scalar and aggregate expressions.

Every helper takes and returns Spark SQL strings, so helpers compose freely (including inside lambdas
and window clauses) and a wide projection needs only one JVM call.
"""
