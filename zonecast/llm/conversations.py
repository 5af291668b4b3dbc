"""Repair conversations so that an optional system turn is followed by complete user/assistant exchanges.

Spark detects faults, sorts the rows and rebuilds the turns. Python receives only one small integer code
per row, from which :mod:`zonecast.llm.edit_paths` chooses the edits.

Long conversations are split into parts. Each part is composed into a single step, and consecutive
steps are composed in a tree reduction. A top-down pass then assigns each part its start and end
states, and the parts are repaired in parallel. The edits are the same as without splitting.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from zonecast.functions.expressions import aggregate, derive, project, struct_of
from zonecast.llm import edit_paths
from zonecast.llm.edit_paths import (
    BLANK,
    DUPLICATE,
    ENDED,
    FAULTS,
    NOBODY,
    ROLES,
    SOUND,
    TRUNCATED,
    EditCosts,
    Step,
)
from zonecast.llm.ordering import running_totals
from zonecast.llm.staging import (
    StagingArea,
    checkpoint_table,
    lookup,
    bloom_filtered_lookup,
    staging,
)
from zonecast.llm.texts import ddl_to_arrow_schema
from zonecast.storage.scratch import materialize

MAX_ROWS_PER_PART = 1024
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_FAULT_EXPR = f"""CASE WHEN NOT text RLIKE r'[^{_WHITESPACE_CHARS}]' THEN {BLANK} WHEN said_before THEN {DUPLICATE}
    WHEN NOT text RLIKE r'[.!?][{_WHITESPACE_CHARS}]*+\\z' THEN {TRUNCATED} ELSE {SOUND} END"""
_ROLE_STATE_CASES = " ".join(
    f"WHEN '{role[0]}' THEN {state}" for state, role in ROLES.items()
)
_ROW_CODE_EXPR = (
    f"{len(FAULTS)} * CASE left(role, 1) {_ROLE_STATE_CASES} ELSE {NOBODY} END + fault"
)

_STEP_SCHEMA = "array<struct<before: int, after: int, cost: bigint, digits: string>>"
_EDITS_SCHEMA = "struct<cost: bigint, audit: string, turns: array<struct<origin: int, role: string>>>"


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = MAX_ROWS_PER_PART
) -> DataFrame:
    """Repair the conversations in ``df`` (conv_id, turn, role, text), which may be of any length.

    Returns one row per conversation. Conversations with more than ``part_rows`` rows are flagged as ``split``
    and have one row per ``part``; sum their counts and concatenate their lists in part order:

    * ``turns``: the repaired role and text, with the original turn unless inserted; inserted texts are empty.
    * ``audit`` and ``cost``: the minimum-cost edits (Delete, Insert, Keep, Rerole), with ties broken lexicographically.
    * ``blank``, ``duplicate``, ``truncated``: row counts by first matching fault: empty or whitespace-only text, the same
      role and text as an earlier row, or text not ending in '.', '!' or '?'. Blank and duplicate rows are always deleted.
    * ``gaps`` counts skipped turn numbers (null on 64-bit overflow), and ``illegal`` counts invalid role
      transitions between adjacent rows.

    Roles are identified by their first letter. A null role or text is treated as empty, and null is a valid conv_id.
    Rows are ordered by turn (nulls first), role and text. Other columns are ignored, and empty input gives
    empty output. Texts may have any length, and are shuffled once unless their conversation is split.
    """
    if part_rows < 3:
        raise ValueError("part_rows must be at least 3")
    cleanup_exprs = {
        name: f"coalesce(make_valid_utf8({name}), '')" for name in ("role", "text")
    }
    df = project(df, chat=struct_of("conv_id"), turn="bigint(turn)", **cleanup_exprs)
    sizes_df = aggregate(df, ["chat"], n="count(1)")
    long_chats = checkpoint_table(
        sizes_df.where(f"n > {part_rows}"), longest="max(n)"
    ).select("chat")
    if not long_chats.count:
        return derive(_repair_parts(_build_single_parts(df), costs), split="false")
    with staging(df.sparkSession) as stage:
        parts_df = _split_into_parts(
            bloom_filtered_lookup(df, long_chats, "chat"),
            long_chats.figures["longest"],
            costs,
            part_rows,
            stage,
        )
        split_df = materialize(_repair_parts(parts_df, costs))
    unsplit_df = _repair_parts(
        _build_single_parts(bloom_filtered_lookup(df, long_chats, "chat", "left_anti")),
        costs,
    )
    return derive(unsplit_df, split="false").unionByName(derive(split_df, split="true"))


def repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return the counts, audit and ``repaired_sha256`` for each conversation from :func:`repair_conversations`.

    The digest covers the ``role:text`` lines. Partial SHA-256 digests cannot be merged, so the lines of a
    split conversation stream through a single task, one batch at a time.
    """
    lines_expr = (
        r"array_join(transform(turns, said -> concat(said.role, ':', said.text)), '\n')"
    )
    unsplit_df = project(
        repaired_df.where("NOT split"),
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        repaired_sha256=f"sha2({lines_expr}, 256)",
    )
    schema = to_arrow_schema(unsplit_df.schema)

    def merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals, audits, digest, separator = Counter(), [], hashlib.sha256(), ""
            for part in parts:
                totals.update(
                    {
                        name: 1 << 63 if part[name] is None else part[name]
                        for name in COUNT_COLUMNS
                    }
                )
                audits.append(part["audit"])
                if part["lines"]:
                    digest.update((separator + part["lines"]).encode())
                    separator = "\n"
            counts = {name: total for name, total in totals.items() if total < 1 << 63}
            row = {
                "conv_id": conv_id,
                **counts,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([row], schema)

    split_df = project(
        repaired_df.where("split"),
        "conv_id",
        "part",
        *COUNT_COLUMNS,
        "audit",
        lines=lines_expr,
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.union(sorted_df.mapInArrow(merge_parts, unsplit_df.schema))


def repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into a training table: conv_id, turn, role, text, original_turn.

    Turns are numbered consecutively from 0, even across the parts of a split conversation, which is never collected in one place.
    Inserted turns have empty text and a null original turn. Conversations whose rows were all deleted are omitted.
    """
    keyed_df = project(repaired_df, "part", "split", "turns", chat=struct_of("conv_id"))
    parts = checkpoint_table(keyed_df, n_split="count_if(split)")
    with_offsets_df = derive(parts.rows.where("NOT split"), first_turn="0L")
    if parts.figures["n_split"]:
        split_df = parts.rows.where("split")
        with staging(repaired_df.sparkSession) as stage:
            part_sizes = stage(project(split_df, "chat", "part", n="size(turns)"))
            totals_df = derive(
                running_totals(part_sizes, ["chat", "part"], stage, through="n"),
                before="through - n",
            )
            with_base_df = lookup(
                totals_df,
                stage(aggregate(totals_df, ["chat"], base="min(before)")),
                "chat",
            )
            offsets_df = materialize(
                project(with_base_df, "chat", "part", first_turn="before - base")
            )
        with_offsets_df = with_offsets_df.unionByName(
            split_df.join(offsets_df, ["chat", "part"])
        )
    turns_df = with_offsets_df.selectExpr(
        "chat.conv_id", "first_turn", "posexplode(turns) AS (place, said)"
    )
    return project(
        turns_df,
        "conv_id",
        "first_turn + place AS turn",
        "said.role",
        "said.text",
        original_turn="said.turn",
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    is_duplicate = "row_number() OVER (PARTITION BY chat, role, text ORDER BY turn) > 1"
    parts_df = _aggregate_parts(
        derive(df.repartition("chat"), part="0L", said_before=is_duplicate)
    )
    return derive(
        parts_df,
        start=str(NOBODY),
        goal=str(ENDED),
        turn_before="bigint(NULL)",
        role_before="string(NULL)",
    )


def _split_into_parts(
    df: DataFrame,
    max_chat_rows: int,
    costs: EditCosts,
    part_rows: int,
    stage: StagingArea,
) -> DataFrame:
    rows_with_ids = stage(derive(df, copy="monotonically_increasing_id()"))
    numbered_df = running_totals(
        rows_with_ids, ["chat", "turn", "role", "text", "copy"], stage, position="1"
    )
    numbered_df = derive(
        numbered_df,
        said=struct_of("chat", "role", digest="sha2(text, 256)"),
        part=f"position div {part_rows}",
    )
    duplicates = stage(
        aggregate(numbered_df, ["said"], first="min(position)", n="count(1)")
        .where("n > 1")
        .drop("n")
    )
    flagged_df = derive(
        lookup(numbered_df, duplicates, "said", "left"),
        said_before="coalesce(position > first, false)",
    )
    parts_df = stage(_aggregate_parts(flagged_df)).rows

    steps_by_code = _build_steps_by_code(costs)
    compose_udf = _memoized_arrow_udf(
        lambda codes: edit_paths.compose_steps([steps_by_code[code] for code in codes]),
        _STEP_SCHEMA,
    )
    nodes_df = parts_df.select("chat", "part", compose_udf("rows.code").alias("step"))
    last_row_exprs = {
        f"{name}_before": f"element_at(rows.{name}, -1)" for name in ("turn", "role")
    }
    boundaries_df = project(parts_df, "chat", part="part + 1", **last_row_exprs)
    states_df = _states(
        nodes_df, max_chat_rows // part_rows + 2, costs, part_rows, stage
    )
    return parts_df.join(
        states_df.join(boundaries_df, ["chat", "part"], "left"), ["chat", "part"]
    )


def _aggregate_parts(df: DataFrame) -> DataFrame:
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    return aggregate(
        derive(df, fault=_FAULT_EXPR),
        ["chat", "part"],
        rows=f"sort_array(collect_list({struct_of('turn', 'role', 'text', 'said_before', code=_ROW_CODE_EXPR)}))",
        **{name: f"count_if(fault = {fault})" for name, fault in fault_codes.items()},
    )


def _states(
    nodes_df: DataFrame,
    max_nodes: int,
    costs: EditCosts,
    fan_in: int,
    stage: StagingArea,
) -> DataFrame:
    """Compute the ``start`` and ``goal`` states of each node (chat, part, step), given at most ``max_nodes`` per conversation."""
    is_root_level = max_nodes <= fan_in
    by_parent_df = project(
        nodes_df,
        "chat",
        child=struct_of("part", "step"),
        part="0L" if is_root_level else f"part div {fan_in}",
    )
    parents_df = stage(
        aggregate(
            by_parent_df, ["chat", "part"], children="sort_array(collect_list(child))"
        )
    ).rows
    if is_root_level:
        parents_df = derive(parents_df, start=str(NOBODY), goal=str(ENDED))
    else:
        compose_udf = _memoized_arrow_udf(
            lambda steps: edit_paths.compose_steps(_structs_to_steps(steps)),
            _STEP_SCHEMA,
        )
        parent_steps_df = parents_df.select(
            "chat", "part", compose_udf("children.step").alias("step")
        )
        parents_df = parents_df.join(
            _states(parent_steps_df, max_nodes // fan_in + 2, costs, fan_in, stage),
            ["chat", "part"],
        )

    def find_start_states(steps: list, start: int, goal: int) -> list[int]:
        return [
            edge[0]
            for edge in _find_edit_path(_structs_to_steps(steps), start, goal, costs)
        ][: len(steps)]

    with_starts_df = parents_df.withColumn(
        "starts",
        _memoized_arrow_udf(find_start_states, "array<int>")(
            "children.step", "start", "goal"
        ),
    )
    children_df = with_starts_df.selectExpr(
        "chat", "starts", "goal", "posexplode(children.part) AS (place, part)"
    )
    return project(
        children_df,
        "chat",
        "part",
        start="starts[place]",
        goal="coalesce(get(starts, place + 1), goal)",
    )


def _repair_parts(parts_df: DataFrame, costs: EditCosts) -> DataFrame:
    steps_by_code = _build_steps_by_code(costs)

    def compute_edits(codes: list[int], start: int, goal: int) -> tuple:
        path = _find_edit_path(
            [steps_by_code[code] for code in codes], start, goal, costs
        )
        turns = []
        for row_index, (state, _, _, digits) in enumerate(path):
            for digit in digits.replace(edit_paths.DELETE, ""):
                state = (
                    edit_paths.ASSISTANT
                    if state == edit_paths.USER
                    else edit_paths.USER
                )
                is_inserted = digit == edit_paths.INSERT
                is_kept = digit == edit_paths.KEEP
                turns.append(
                    (
                        None if is_inserted else row_index,
                        None if is_kept else ROLES[state],
                    )
                )
        return (
            sum(edge[2] for edge in path),
            "".join(edge[3] for edge in path).translate(
                edit_paths.DIGITS_TO_EDIT_CODES
            ),
            turns,
        )

    edits_df = derive(
        parts_df.withColumn(
            "edits",
            _memoized_arrow_udf(compute_edits, _EDITS_SCHEMA)(
                "rows.code", "start", "goal"
            ),
        ),
        numbers="array_distinct(array_compact(array_prepend(rows.turn, turn_before)))",
        neighbours="transform(rows, (row, i) -> left(if(i = 0, role_before, rows[i - 1].role), 1) || left(row.role, 1))",
    )
    turn_expr = struct_of(
        turn="get(rows, edit.origin).turn",
        role="coalesce(edit.role, get(rows, edit.origin).role)",
        text="coalesce(get(rows, edit.origin).text, '')",
    )
    gap_count_expr = (
        "try_subtract(array_max(numbers), array_min(numbers)) - (size(numbers) - 1)"
    )
    repaired_df = derive(
        edits_df,
        gaps=f"if(size(numbers) = 0, 0L, {gap_count_expr})",
        illegal="bigint(size(filter(neighbours, pair -> pair NOT IN ('su', 'ua', 'au'))))",
        cost="edits.cost",
        turns=f"transform(edits.turns, edit -> {turn_expr})",
    )
    return repaired_df.select(
        "chat.conv_id", "part", *COUNT_COLUMNS, "edits.audit", "turns"
    )


def _build_steps_by_code(costs: EditCosts) -> list[Step]:
    """Build a lookup table of steps indexed by row code."""
    return [
        costs.row_step(speaker, fault)
        for speaker in (NOBODY, *ROLES)
        for fault in FAULTS
    ]


def _structs_to_steps(steps: list[list[dict]]) -> list[Step]:
    return [[tuple(edge.values()) for edge in step] for step in steps]


def _find_edit_path(
    steps: list[Step], start: int, goal: int, costs: EditCosts
) -> list[edit_paths.Edge]:
    return list(
        edit_paths.follow(
            [*steps, costs.closing_step()] if goal == ENDED else steps, start, goal
        )
    )


def _memoized_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` once per distinct row in a batch, since most conversations share a structure."""
    (field,) = ddl_to_arrow_schema(f"result {return_type}")

    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in columns)))
        dictionary_indices = (
            pa.array(map(repr, rows), pa.string()).dictionary_encode().indices
        )
        distinct_rows = dict(zip(dictionary_indices.to_pylist(), rows))
        return pa.array(
            [func(*row) for row in distinct_rows.values()], field.type
        ).take(dictionary_indices)

    return F.arrow_udf(evaluate_batch, return_type)
