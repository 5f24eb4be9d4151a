"""Test that integer-weighted repair matches the reference search, regardless of segmentation. All turns are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random

import pytest

from haulhouse.llm.conversations import (
    list_edits,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from haulhouse.llm.edit_paths import (
    CLOSING_MOVES,
    DONE,
    AUDIT_LETTERS,
    START,
    find_best_path,
    compute_min_weights,
    row_moves,
)
from haulhouse.sources.schema import create_local_df
from tests.compare import to_multiset, collect_sorted
from tests.llm import naive_repair

CONFLICTING_COLUMNS = "conversation segment rows count number digest start end whole edits task seen".split()
ROLES = ["user", "assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TEXTS = ["Hi.", "Why? \n", "cut off", "cut. ", "", " \t\x0b", None, "a:b\nuser:c!"]


def make_turns_df(spark, conversations: dict):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def random_conversation(rng: Random, size: int) -> list[tuple]:
    def make_row(index: int) -> tuple:
        text = (
            rng.choice(TEXTS)
            if rng.random() < 0.25
            else f"Line {index}" + rng.choice("....!?,")
        )
        return (
            rng.choice([index] * 8 + [None, index - 1, index + 3]),
            rng.choice(ROLES),
            text,
        )

    return [make_row(index) for index in range(size)]


def test_best_path_minimizes_cost_and_breaks_ties_by_audit():
    turn_types = list(product(["system", "user", "assistant", "tool"], [".", "", None]))
    for sequence in (
        sequence for size in range(4) for sequence in product(turn_types, repeat=size)
    ):
        rows = [
            (n, role, "" if suffix is None else f"{n}{suffix}")
            for n, (role, suffix) in enumerate(sequence)
        ]
        steps = [
            row_moves(role[0], defect)
            for (_, role, _), defect in zip(rows, naive_repair.find_defects(rows))
        ]
        path = find_best_path(steps, START, DONE)
        audit = "".join(move.digits for move in path).translate(AUDIT_LETTERS)
        assert (
            sum(move.cost for move in path),
            audit,
        ) == naive_repair.find_min_cost_repair(rows)[:2]


def test_weight_encodes_cost_then_padded_audit():
    steps = [
        row_moves("u", None),
        row_moves("u", "truncated"),
        row_moves("a", None),
        row_moves("a", "blank"),
        CLOSING_MOVES,
    ]
    # "KIKKD" costs 6 as well, but "KDKD" sorts first.
    assert compute_min_weights(steps, DONE)[START] == 0x6_3131_000000


@pytest.mark.parametrize("segment_rows", [1024, 7])
def test_edge_case_conversations_match_reference(spark, segment_rows):
    rng = Random(13)
    conversations = {
        index: random_conversation(rng, rng.randint(1, 11)) for index in range(40)
    }
    conversations |= {
        None: random_conversation(rng, 30),
        100: random_conversation(rng, 150),
    }
    conversations[101] = [(1, "user", "Again.")] * 40
    conversations[102] = [
        (None, "user", "x" * 2_000_000),
        (None, None, None),
        (None, "assistant", "ok."),
    ]
    conversations[103] = [(n, "user", " ") for n in range(20)]
    segments_df = repair_conversations(
        make_turns_df(spark, conversations), segment_rows
    )
    assert to_multiset(build_repair_report(segments_df)) == Counter(
        (key, *naive_repair.build_report(r)) for key, r in conversations.items()
    )

    repaired = {conv_id: () for conv_id in conversations}
    for turn in get_repaired_turns(segments_df).orderBy("segment", "place").collect():
        repaired[turn.conv_id] += ((turn.role, turn.text),)
    assert repaired == {
        k: naive_repair.find_min_cost_repair(naive_repair.sort_turns(r))[2]
        for k, r in conversations.items()
    }
    assert max(len(segment.rows) for segment in segments_df.collect()) <= segment_rows


def test_repairs_match_hand_computed_values(spark):
    conversations = {
        1: [
            (0, "system", "Be brief."),
            (1, "user", "Hello?"),
            (2, "assistant", "Hello."),
        ],
        2: [(0, "system", "Be brief.")],
        3: [(0, "user", "One?"), (4, "user", "Two")],
        4: [(0, "user", "One?"), (1, "assistant", " ")],
        5: [(0, "assistant", "Unasked.")],
    }
    report_df = build_repair_report(
        repair_conversations(make_turns_df(spark, conversations))
    )
    assert collect_sorted(report_df, "conv_id", "gaps", "illegal", "cost", "audit") == [
        (1, 0, 0, 0, "KKK"),
        (2, 0, 0, 3, "D"),
        (3, 3, 1, 3, "KR"),
        (4, 0, 0, 5, "KDI"),
        (5, 0, 0, 2, "IK"),
    ]


def test_empty_input_returns_no_conversations(spark):
    segments_df = repair_conversations(make_turns_df(spark, {}))
    assert (
        build_repair_report(segments_df).collect()
        == get_repaired_turns(segments_df).collect()
        == []
    )


@pytest.mark.parametrize("segment_rows", [8, 1024])
def test_list_edits_matches_changes_in_audit(spark, segment_rows):
    rng = Random(13)
    # Synthetic turns with roles and texts in random order.
    roles = ["system", "user", "assistant", None]
    texts = [None, " ", "Cut", *(f"Line {n}." for n in range(12))]
    conversations = {
        key: [(n, rng.choice(roles), rng.choice(texts)) for n in range(20)]
        for key in (None, 1, 2, 3)
    }
    conversations |= {
        4: [(0, "user", "Well?"), (1, "assistant", "Fine.")],
        5: [(None, "user", "Alone.")],
    }
    expected = {}
    for conv_id, conversation in conversations.items():
        rows = naive_repair.sort_turns(conversation)
        row_iter = (
            (*row, defect) for row, defect in zip(rows, naive_repair.find_defects(rows))
        )
        _, audit, _ = naive_repair.find_min_cost_repair(rows)
        edits = [(op, *(4 * [None] if op == "I" else next(row_iter))) for op in audit]
        expected[conv_id] = [edit for edit in edits if edit[0] != "K"]
    turns = [
        (conv_id, *row)
        for conv_id, conversation in conversations.items()
        for row in conversation
    ]
    turns = create_local_df(
        spark, turns, "conv_id long, turn int, role string, text string"
    )
    actual = sorted(
        list_edits(repair_conversations(turns, segment_rows)).collect(),
        key=lambda row: row[1:3],
    )
    assert {
        conv_id: [row[3:] for row in actual if row.conv_id == conv_id]
        for conv_id in conversations
    } == expected
