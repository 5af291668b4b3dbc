"""Glue for the few steps that run as NumPy code inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Task code travels with its job, so executors need NumPy and Arrow but no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Columns as a (columns, rows) array of doubles, with NaN for null."""
    values = np.empty((len(columns), rows.num_rows))
    for index, column in enumerate(columns):
        values[index] = (
            rows.column(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
        )
    return values
