"""Row-based window expressions that track how many preceding and following rows they need."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from zonecast.functions.numbers import snap_to_zero


@dataclass(frozen=True)
class Windowed:
    """A SQL expression template with a ``{series}`` placeholder for the window's partitioning and ordering."""

    template: str
    before: int = 0
    after: int = 0

    def sql(self, window_spec: str) -> str:
        """Render the expression with the given ``PARTITION BY ... ORDER BY ...`` clause."""
        return self.template.replace("{series}", window_spec)


WindowStep = dict[str, Windowed]


def lag(column: str, offset: int = 1) -> Windowed:
    """Return the value ``offset`` rows before the current row."""
    return Windowed(f"lag({column}, {offset}) OVER ({{series}})", before=offset)


def lead(column: str, offset: int = 1) -> Windowed:
    """Return the value ``offset`` rows after the current row."""
    return Windowed(f"lead({column}, {offset}) OVER ({{series}})", after=offset)


def trailing_agg(agg_expr: str, width: int) -> Windowed:
    """Aggregate over the last ``width`` rows, allowing partial windows."""
    return Windowed(
        f"{agg_expr} OVER ({{series}} ROWS {width - 1} PRECEDING)", before=width - 1
    )


def rolling_moments(column: str, widths: Sequence[int]) -> list[WindowStep]:
    """Build the steps that :func:`rolling_mean` and :func:`rolling_std` require for each width.

    Each width must be a multiple of the previous one. Spark recomputes a sliding frame for every
    row; combining a few smaller lagged windows is several times faster, equally accurate,
    and gives a standard deviation of exactly 0 for constant values.
    """
    return [
        step
        for block_width, width in pairwise([1, *widths])
        for step in _combine_moments(column, block_width, width)
    ]


def _combine_moments(column: str, block_width: int, width: int) -> list[WindowStep]:
    """Compute a window's mean and scatter (sum of squared deviations) from those of its non-overlapping blocks."""
    n_blocks, remainder = divmod(width, block_width)
    if n_blocks < 2 or remainder:
        raise ValueError(
            f"a window of {width} rows cannot be pooled from windows of {block_width}"
        )
    mean, scatter = (
        (f"_mean_{block_width}", f"_scatter_{block_width}")
        if block_width > 1
        else (column, "0")
    )
    means = {
        f"_mean_{block_width}_{i}": lag(mean, i * block_width)
        for i in range(1, n_blocks)
    }
    scatters = {
        f"_scatter_{block_width}_{i}": lag(scatter, i * block_width)
        for i in range(1, n_blocks)
        if block_width > 1
    }

    # Center on the current block's mean to avoid catastrophic cancellation with large values.
    deltas = [f"({lagged_mean} - {mean})" for lagged_mean in means]
    delta_sum = f"({' + '.join(deltas)})"
    ss_between = f"{' + '.join(f'{delta} * {delta}' for delta in deltas)} - {delta_sum} * {delta_sum} / {n_blocks}"
    ss_within = " + ".join([scatter, *scatters])
    pooled = {
        f"_mean_{width}": Windowed(f"{mean} + {delta_sum} / {n_blocks}"),
        f"_scatter_{width}": Windowed(f"{ss_within} + {block_width} * ({ss_between})"),
    }
    return [means | scatters, pooled]


def rolling_mean(width: int, tolerance: float = 1e-12) -> Windowed:
    """Return the mean of the last ``width`` rows (0 if within ``tolerance`` of 0), or null if any value is missing."""
    return Windowed(snap_to_zero(f"_mean_{width}", tolerance))


def rolling_std(width: int) -> Windowed:
    """Return the sample standard deviation of the last ``width`` rows, or null if any value is missing."""
    return Windowed(f"sqrt(_scatter_{width} / {width - 1})")
