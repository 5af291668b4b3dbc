"""Find record boundaries in a quoted CSV file that is read in parallel splits.

A newline ends a record only outside quotes, and a split does not know its initial quote state. Each line
therefore gets a state transition: whether it ends inside quotes when it starts outside (``if_outside``) or
inside (``if_inside``). Transitions are composed within each split, then across a file's few splits.
This gives each split its actual initial state and the number of records that precede it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.functions.expressions import aggregate, derive, project, struct_of, text

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
# Match complete fields followed by an unclosed quoted field. An opening quote must be at the start of a field.
_UNCLOSED_QUOTE_PATTERN = text(
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)

_PART_WINDOW = "PARTITION BY file, part ORDER BY position"
_FILE_WINDOW = "PARTITION BY file ORDER BY part"
_PRECEDING_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble ``lines`` (file, part, position, line) into CSV records (file, position, raw_text).

    Input positions only need to order lines within a split. Output positions are zero-based within each file.
    """
    transitions = {
        "if_outside": f"line RLIKE {_UNCLOSED_QUOTE_PATTERN}",
        "if_inside": f"""concat('"', line) RLIKE {_UNCLOSED_QUOTE_PATTERN}""",
    }
    lines = _accumulate_quote_state(derive(lines, **transitions), _PART_WINDOW)
    splits = aggregate(
        lines,
        ["file", "part"],
        **{state_col: f"max_by({state_col}, position)" for state_col in transitions},
        **{
            f"closed_{state_col}": f"count_if(NOT {state_col})"
            for state_col in transitions
        },
    )
    split_states = derive(
        _accumulate_quote_state(splits, _FILE_WINDOW),
        begins_inside=f"lag(if_outside, 1, false) OVER ({_FILE_WINDOW})",
    )
    records_before_split = f"sum(IF(begins_inside, closed_if_inside, closed_if_outside)) OVER ({_FILE_WINDOW} {_PRECEDING_ROWS})"
    split_offsets = project(
        split_states,
        "file",
        "part",
        "begins_inside",
        records_before=f"coalesce({records_before_split}, 0)",
    )

    index_in_split = f"count_if(NOT IF(begins_inside, if_inside, if_outside)) OVER ({_PART_WINDOW} {_PRECEDING_ROWS})"
    numbered = derive(
        lines.join(split_offsets, ["file", "part"], "left"),
        record_no=f"records_before + {index_in_split}",
    )
    record_text = rf"array_join(sort_array(collect_list({struct_of('part', 'position', 'line')})).line, '\n')"
    return aggregate(
        numbered, ["file", "record_no"], raw_text=record_text
    ).withColumnRenamed("record_no", "position")


def _accumulate_quote_state(df: DataFrame, window_spec: str) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition up to and including that row.

    A row preserves, toggles or overwrites the state, so the result is the last state set with later toggles applied.
    """
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    with_parity = derive(
        df, flipped=f"count_if(if_outside AND NOT if_inside) {running_window} % 2 = 1"
    )
    with_last_set = derive(
        with_parity,
        last_set=f"last(IF(if_outside = if_inside, if_outside != flipped, NULL), true) {running_window}",
    )
    state_exprs = {
        "if_outside": "coalesce(last_set, false) != flipped",
        "if_inside": "coalesce(last_set, true) != flipped",
    }
    return derive(with_last_set, **state_exprs).select(*df.columns)
