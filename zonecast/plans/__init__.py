"""Forecasting logic expressed as DataFrame transformations.

A plan may check a size or persist an intermediate result, but it never publishes an output.
"""
