"""Test conversation repair against reference solvers. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.llm.conversations import repair_conversations
from frostline.llm.edit_tables import END, BlockTables, EditCosts
from frostline.sources.reports import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm import plain_repair

COSTS = [EditCosts(), EditCosts(rerole=2, delete=2, insert=1, truncated=1)]
TABLES = [
    (costs, BlockTables.build(costs, block_size))
    for costs in COSTS
    for block_size in (1, 3, 4)
]
ROW_STRATEGY = st.tuples(st.sampled_from("suuaax"), st.sampled_from("---tbd"))


def encode_roles_and_faults(rows):
    return "".join(role for role, _ in rows), "".join(fault for _, fault in rows)


def make_turns_df(spark, rows):
    """Build a three-partition DataFrame with extra columns whose names clash with internal ones."""
    df = create_local_dataframe(
        spark, "conv_id BIGINT, turn INT, role STRING, text STRING", rows
    )
    extra_columns = {
        name: F.lit("extra") for name in ("origin", "segment", "rows", "Cost", "audit")
    }
    return df.withColumns(extra_columns).repartition(3)


def random_conversation(conv_id, length, texts=30):
    """Yield turns with mostly alternating roles, sampling from all fault types and nulls."""
    rng = random.Random(conv_id)
    for turn in range(length):
        role = rng.choice(
            [*[("user", "assistant")[turn % 2]] * 9, "user", "system", None, "é"]
        )
        text = f"Line {rng.randrange(texts)}" + rng.choice(
            [".", "?\n", "! ", ".", "", "。"]
        )
        text = rng.choice([*[text] * 15, None, "", " \t\x0b", " "])
        yield conv_id, rng.choice([*[turn] * 9, turn + 2, turn - 1, None]), role, text


@settings(max_examples=40, deadline=None)
@given(st.lists(ROW_STRATEGY, max_size=3), st.sampled_from(TABLES))
def test_edit_script_minimizes_cost_and_breaks_ties_lexicographically(rows, config):
    costs, tables = config
    edits, roles, cost, _ = tables.trace(*encode_roles_and_faults(rows))
    assert (cost, edits, roles) == plain_repair.solve_by_brute_force(
        *encode_roles_and_faults(rows), costs
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(ROW_STRATEGY, max_size=40), st.sampled_from(TABLES), st.integers(0, 40))
def test_block_tables_match_shortest_path_for_any_split_point(
    rows, config, split_index
):
    costs, tables = config
    cost, edits, roles = plain_repair.solve_by_shortest_path(
        *encode_roles_and_faults(rows), costs
    )
    assert tables.trace(*encode_roles_and_faults(rows))[:3] == (edits, roles, cost)

    suffix_vector = int(
        tables.vectors_ahead(*encode_roles_and_faults(rows[split_index:]))[END]
    )
    prefix = tables.trace(
        *encode_roles_and_faults(rows[:split_index]), behind=suffix_vector
    )
    suffix = tables.trace(*encode_roles_and_faults(rows[split_index:]), prefix.state)
    assert (prefix.edits + suffix.edits, prefix.cost + suffix.cost) == (edits, cost)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello! "),
        (1, 5, "user", "And then"),
    ]
    repaired = repair_conversations(make_turns_df(spark, rows))
    assert_same_rows(
        repaired.report.drop("repaired_sha256"), [(1, 2, 0, 1, 1, 3, 5, "KKDRD")]
    )
    assert_same_rows(
        repaired.turns,
        [
            (1, 0, "system", "Be brief.", "K", 0),
            (1, 1, "user", "Hello?", "K", 1),
            (1, 2, "assistant", "Hello! ", "R", 2),
        ],
    )


@pytest.mark.parametrize(
    ("costs", "segment_bytes"), [(COSTS[0], 4 << 20), (COSTS[0], 150), (COSTS[1], 20)]
)
def test_report_and_turns_match_reference_for_any_segment_size(
    spark, costs, segment_bytes
):
    rows = [
        row
        for conv_id in range(120)
        for row in random_conversation(conv_id, conv_id % 11)
    ]
    rows += [
        *random_conversation(500, 600, texts=900),
        *random_conversation(None, 9),
        (501, None, None, None),
    ]
    rows += [
        (502, 0, "user", "Long? " * 200_000),
        *[(502, 1, "assistant", "Again.")] * 40,
    ]
    repaired = repair_conversations(make_turns_df(spark, rows), costs, segment_bytes)
    expected_report, expected_turns = plain_repair.repair(rows, costs)
    assert_same_rows(repaired.report, expected_report)
    assert_same_rows(repaired.turns, expected_turns)


def test_large_conversation_is_split_into_bounded_segments(spark):
    rows = [
        *random_conversation(1, 3000, texts=10**6),
        *[(1, None, "user", "Same.")] * 3000,
    ]
    segments = repair_conversations(
        make_turns_df(spark, rows), segment_bytes=1000
    ).segments
    assert segments.agg(F.max(F.size("rows"))).first()[0] <= 250


def test_empty_table(spark):
    repaired = repair_conversations(make_turns_df(spark, []))
    assert repaired.report.isEmpty() and repaired.turns.isEmpty()


def test_rejects_non_positive_costs_and_oversized_blocks():
    with pytest.raises(ValueError, match="positive"):
        BlockTables.build(EditCosts(insert=0))
    with pytest.raises(ValueError, match="too large"):
        BlockTables.build(block=7)
