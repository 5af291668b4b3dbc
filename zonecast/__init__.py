"""Hourly electricity demand and price forecasting for many grid zones, on Apache Spark."""

__version__ = "0.1.0"
