"""Test conversation repair against an exhaustive search over edit scripts. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import asdict

import pytest

from tests.helpers import assert_rows_equal, frame, records, collect_tuples
from tests.llm import plain
from tests.llm.samples import with_conflicting_columns
from zonecast.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from zonecast.llm.edit_paths import EditCosts
from zonecast.llm.tables import SCHEMAS
from zonecast.operators.sizing import MAX_GROUP_ROWS

ROLES = (
    ["user"] * 5 + ["assistant"] * 5 + ["system", "system", "tool", "agent", "", None]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "\xa0",
    "Again.",
    "Again.",
    "Why?\r\n",
    "Wait... no",
    "漢字🙂!",
]


def make_conversations_df(spark, rows):
    return frame(spark, SCHEMAS["conversations"], rows).repartition(3)


def random_rows(seed, lengths):
    rng, rows = random.Random(seed), []
    for conv_id, length in zip([None, *range(len(lengths))], lengths):
        for _ in range(length):
            text = (
                rng.choice(EDGE_CASE_TEXTS)
                if rng.random() < 0.3
                else f"Line {rng.random()}{rng.choice('...!x')}"
            )
            turn = None if rng.random() < 0.05 else rng.randrange(-3, 2 * length)
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return rows


def reference_repairs(rows, costs):
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    return [
        {"conv_id": conv_id, **plain.repair_conversation(turns, **asdict(costs))}
        for conv_id, turns in grouped.items()
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 9, 1, 2), EditCosts(1, 1, 1, 0)], ids=str
)
def test_repairs_match_exhaustive_search(spark, costs):
    rows = random_rows(1, [1 + n % 12 for n in range(400)])
    input_df = with_conflicting_columns(make_conversations_df(spark, rows)).selectExpr(
        "*", "1 AS chat", "1 AS part", "1 AS cost"
    )
    assert_rows_equal(
        repair_report(repair_conversations(input_df, costs)),
        reference_repairs(rows, costs),
    )


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 0)], ids=str)
def test_splitting_long_conversations_does_not_change_edits(spark, setting, costs):
    setting(MAX_GROUP_ROWS, 100)
    rows = random_rows(2, [90, 70, *range(1, 25)]) + [(99, 1, "user", "Same.")] * 40
    repaired_df = repair_conversations(
        make_conversations_df(spark, rows), costs, part_rows=4
    )
    assert_rows_equal(repair_report(repaired_df), reference_repairs(rows, costs))
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in collect_tuples(repaired_df, "audit")
        )
        == 4
    )


def test_repaired_turns_record_original_turn_numbers(spark):
    texts = ["Be brief.", "Hi!", "Hi!", "Hello.", "Cut o", "And now?"]
    roles = ["system", "user", "user", "user", "assistant", "user"]
    rows = [
        (7, turn, role, text)
        for turn, role, text in zip([0, 1, 2, 3, 6, 7], roles, texts)
    ]
    (repaired,) = records(
        repair_conversations(make_conversations_df(spark, rows), EditCosts(insert=1))
    )
    assert [tuple(turn.values()) for turn in repaired.pop("turns")] == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (None, "assistant", ""),
        (3, "user", "Hello."),
        (7, "assistant", "And now?"),
    ]
    expected_counts = {
        "gaps": 2,
        "blank": 0,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 2,
        "cost": 6,
    }
    assert repaired == {
        "conv_id": 7,
        "part": 0,
        "split": False,
        "audit": "KKDIKDR",
        **expected_counts,
    }


def test_repaired_turns_are_numbered_consecutively_across_parts(spark, setting):
    setting(MAX_GROUP_ROWS, 4)
    rows = random_rows(4, [40, 30, 5, 1]) + [(99, 1, "user", " ")]
    lines_by_conv = defaultdict(dict)
    turns = repaired_turns(
        repair_conversations(make_conversations_df(spark, rows), part_rows=12)
    ).collect()
    for conv_id, turn, role, text, _ in turns:
        lines_by_conv[conv_id][turn] = f"{role}:{text}"
    assert sum(map(len, lines_by_conv.values())) == len(turns)
    for expected in reference_repairs(rows, EditCosts()):
        lines = lines_by_conv[expected["conv_id"]]
        transcript = "\n".join(lines[turn] for turn in range(len(lines)))
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == expected["repaired_sha256"]
        )
    original_turns = {(conv_id, turn, text) for conv_id, turn, _, text in rows}
    assert all(
        (row.conv_id, row.original_turn, row.text) in original_turns
        for row in turns
        if row.text
    )
    assert repaired_turns(
        repair_conversations(make_conversations_df(spark, []))
    ).isEmpty()


def test_handles_long_texts_extreme_turn_numbers_and_empty_input(spark):
    rows = [
        (1, -(2**63), "user", "word " * 200_000 + "." + " " * 200_000),
        (1, 2**63 - 1, "assistant", ". " * 200_000),
    ]
    (expected,) = reference_repairs(rows, EditCosts())
    assert records(
        repair_report(repair_conversations(make_conversations_df(spark, rows)))
    ) == [expected | {"gaps": None}]
    assert repair_report(
        repair_conversations(make_conversations_df(spark, []))
    ).isEmpty()


def test_short_conversations_are_shuffled_once(spark, capsys):
    repair_report(
        repair_conversations(
            frame(spark, SCHEMAS["conversations"], random_rows(3, [5, 5]))
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
