"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import heapq
import re
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tabulark.llm import edit_search
from tabulark.llm.conversation_repair import repair_conversations, repair_report
from tabulark.llm.conversations import SegmentSize, segment_conversations
from tabulark.llm.edit_search import (
    START,
    EditCosts,
    find_min_cost_paths,
    closing_costs,
    build_turn_step,
)
from tabulark.llm.queries import repaired_conversations
from tests.llm.support import TURN_SCHEMA, documents, group_sorted_turns, records
from tests.support import get_executed_plan, rows

ROLES = ["user", "user", "assistant", "assistant", "system", "agent", "tool", "", None]
TEXTS = [
    "Hi.",
    "Hi.",
    "Why?\n",
    "No!",
    "Yes. ",
    "Fine.",
    "cut off",
    "also cut",
    "Dot. ",
    " \t",
    "",
    None,
]


def reference_repair(turns: list[tuple], costs: tuple = (1, 2, 5, 5)) -> tuple:
    """Compute one conversation's expected report by searching all edit scripts by cost, then lexicographically."""
    relabel_cost, delete_cost, insert_cost, truncation_cost = costs
    defects = []
    for i, (_, role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        is_duplicate = any(earlier[1:] == (role, text) for earlier in turns[:i])
        defects.append(
            "blank"
            if not non_whitespace
            else (
                "duplicate"
                if is_duplicate
                else "" if non_whitespace[-1] in ".!?" else "cut"
            )
        )

    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired_turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "-" for role, _ in repaired_turns)
        if (position, initials) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((position, initials))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            break
        for role in ("user", "assistant"):
            heapq.heappush(
                queue,
                (
                    cost + insert_cost,
                    edit_script + "I",
                    position,
                    (*repaired_turns, (role, "")),
                ),
            )
        if position < len(turns):
            (_, original_role, text), base_cost = turns[
                position
            ], cost + truncation_cost * (defects[position] == "cut")
            heapq.heappush(
                queue,
                (cost + delete_cost, edit_script + "D", position + 1, repaired_turns),
            )
            for edit, edit_cost, role in [
                ("K", 0, original_role),
                ("R", relabel_cost, "user"),
                ("R", relabel_cost, "assistant"),
            ]:
                if defects[position] in ("", "cut"):
                    heapq.heappush(
                        queue,
                        (
                            base_cost + edit_cost,
                            edit_script + edit,
                            position + 1,
                            (*repaired_turns, (role, text)),
                        ),
                    )

    turn_numbers = {turn for turn, _, _ in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        f"{a[1][:1]}-{b[1][:1]}" not in ("s-u", "u-a", "a-u")
        for a, b in pairwise(turns)
    )
    digest = hashlib.sha256(
        "\n".join(map(":".join, repaired_turns)).encode()
    ).hexdigest()
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "cut")),
        illegal_transitions,
        cost,
        edit_script,
        digest,
    )


def tangled(n_conversations: int, max_turns: int, n_texts: int = 0) -> list[tuple]:
    """Generate turns with nulls in every column, tied and missing turn numbers, duplicates and unknown roles."""
    rng = Random(max_turns)
    texts = TEXTS + [f"Text {n}." for n in range(n_texts)]
    return [
        (
            conv_id or None,
            rng.choice([None, *range(2 * max_turns)]),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for conv_id in range(n_conversations)
        for _ in range(rng.randint(1, max_turns))
    ]


def collect_report(repaired_df) -> dict:
    return {row[0]: row[1:] for row in rows(repair_report(repaired_df))}


def expected(turn_rows: list[tuple], *costs: tuple) -> dict:
    return {
        conv_id: reference_repair(turns, *costs)
        for conv_id, turns in group_sorted_turns(turn_rows).items()
    }


@pytest.mark.parametrize("costs", [(1, 2, 5, 5), (3, 4, 1, 2), (1, 1, 1, 1)])
def test_selects_min_cost_edit_script_with_lexicographic_tie_break(spark, costs):
    turn_rows = tangled(600, 9, n_texts=12)
    assert collect_report(
        repair_conversations(
            documents(spark, turn_rows, TURN_SCHEMA), EditCosts(*costs)
        )
    ) == expected(turn_rows, costs)


@pytest.mark.parametrize(
    ("size", "costs"),
    [
        (SegmentSize(segment_turns=3), (1, 2, 5, 5)),
        (SegmentSize(segment_bytes=20), (3, 4, 1, 2)),
    ],
    ids=["by_turns", "by_bytes"],
)
def test_segmentation_does_not_change_repairs(spark, size, costs):
    turn_rows = tangled(80, 50, n_texts=60)
    repaired_df = repair_conversations(
        documents(spark, turn_rows, TURN_SCHEMA), EditCosts(*costs), size
    )
    assert repaired_df.agg(F.max("segment")).first()[0] >= 5
    assert collect_report(repaired_df) == expected(turn_rows, costs)


def test_job_matches_reference_on_full_table(spark, data_dir):
    turn_rows = [tuple(row.values()) for row in records(data_dir, "conversations")]
    assert collect_report(repaired_conversations(spark, data_dir)) == expected(
        turn_rows
    )


def test_example_conversation_has_expected_edits_and_turns(spark):
    long_text = "word " * 200_000 + "end."
    messages = [
        ("system", "Be kind."),
        *[("user", long_text)] * 2,
        ("user", "Hello!"),
        ("assistant", " "),
        ("user", "So"),
    ]
    turns_df = documents(
        spark, [(7, 2 * turn, *row) for turn, row in enumerate(messages)], TURN_SCHEMA
    )
    (result,) = repair_conversations(turns_df).collect()
    assert (result.audit, result.cost, result.gaps, result.illegal) == (
        "KKDRDD",
        7,
        5,
        2,
    )
    assert list(map(tuple, result.turns)) == [
        ("system", "Be kind."),
        ("user", long_text),
        ("assistant", "Hello!"),
    ]


def test_listed_conversations_without_turns_are_reported_as_empty(spark):
    turns_df = documents(
        spark,
        [(None, 0, "user", "Hi."), (1, 0, "user", "Hi."), (2, 0, "user", "Hi.")],
        TURN_SCHEMA,
    )
    report_df = repair_report(
        repair_conversations(turns_df.where("NOT conv_id <=> 1")),
        turns_df.where("NOT conv_id <=> 2"),
    )
    assert rows(report_df) == [
        (None, *reference_repair([(0, "user", "Hi.")])),
        (1, *reference_repair([])),
    ]
    assert repair_report(repair_conversations(turns_df.limit(0))).count() == 0


def test_cost_table_block_size_is_sqrt_of_turn_count(monkeypatch):
    calls, costs_to_go = [], edit_search._costs_to_go
    monkeypatch.setattr(
        edit_search,
        "_costs_to_go",
        lambda *args: calls.append(args) or costs_to_go(*args),
    )
    steps = [build_turn_step(initial, None, EditCosts()) for initial in "ua" * 5_000]
    (path,) = find_min_cost_paths(steps, closing_costs(EditCosts()), [START])
    assert {move.edits for move in path} == {"K"}
    assert max(len(block) for block, _ in calls) == 100 and len(calls) < 200


def test_skewed_conversation_of_duplicate_rows_is_split_into_small_segments(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) conv_id", "0 turn", "'user' role", "'Hi.' text"
    )
    segments_df = segment_conversations(turns_df, SegmentSize(segment_turns=50)).parts
    assert tuple(
        segments_df.agg(F.sum(F.size("turns")), F.max(F.size("turns"))).first()
    ) == (10_000, 100)
    hot_key_df = repair_report(
        repair_conversations(turns_df, size=SegmentSize(segment_turns=50))
    ).where("conv_id = 0")
    assert rows(hot_key_df, "duplicate", "illegal", "audit") == [
        (9_999, 9_999, "D" * 10_000)
    ]


def test_unsegmented_conversations_are_shuffled_and_repaired_once(spark):
    plan = get_executed_plan(
        repair_report(
            repair_conversations(documents(spark, tangled(5, 5), TURN_SCHEMA))
        )
    )
    assert plan.count("Exchange") == 1 and plan.count("ObjectHashAggregate") == 2
