"""Reusable DataFrame operators: time-series windows, as-of joins, percentiles and model fitting."""
