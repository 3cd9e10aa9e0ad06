"""Detect faults in conversations and repair their structure with minimum-cost edits.

An unsplit conversation is repaired in a single call. A long one is repaired in parallel with the same result: each
segment computes the minimum-cost path between every pair of states, the same search over those paths determines the
state at each segment boundary, and each segment then edits its own turns.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm import edit_search as search
from tabulark.llm.batches import map_rows
from tabulark.llm.conversations import (
    SegmentSize,
    segment_conversations,
    aggregate_by_conversation,
)
from tabulark.llm.edit_search import (
    BLANK,
    DUPLICATE,
    FAULTS,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    Step,
)

WHITESPACE_CHARS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
# Allowed pairs of consecutive roles, identified by their first letter.
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_REPAIR_SCHEMA = (
    "".join(f"{name} bigint, " for name in COUNT_COLUMNS)
    + "audit string, turns array<struct<role string, text string>>"
)


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), size: SegmentSize = SegmentSize()
) -> DataFrame:
    """Return each conversation's repaired `turns`, the metrics in `COUNT_COLUMNS` and an `audit` string of its edits.

    Each turn is assigned the first fault that applies: blank, duplicate (same role and text as an earlier turn) or
    truncated (not ending in `SENTENCE_ENDS`). `gaps` counts missing turn numbers and `illegal` counts invalid role
    transitions. Roles are identified by their first letter.

    Blank and duplicate turns are deleted. Other turns are kept, relabelled or deleted, and empty turns are inserted, so
    that the result is either empty or an optional system turn followed by user/assistant pairs. Ties between
    minimum-cost repairs are broken by the lexicographically smallest `audit`.

    The result has one row per `conv_id` and `segment`. Only conversations exceeding `size` have multiple segments, and
    empty input produces no rows. See the `conversations` module for the handling of nulls, ties, duplicate rows, long
    texts and extra columns.
    """
    segments = segment_conversations(df, size)
    repairer = _SegmentRepairer(costs)
    if segments.parts is not None:
        parts = segments.parts.join(
            _first_occurrences(segments.parts), "segment_id", "left"
        )
        segments = segments._replace(
            parts=parts.join(_compute_boundary_states(parts, repairer), "segment_id")
        )
    return segments.apply(repairer.repair, _REPAIR_SCHEMA)


def repair_report(
    repaired_df: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with `COUNT_COLUMNS`, `audit` and the `repaired_sha256` of its `role:text` lines.

    If `conv_ids` is given, report exactly those conversations. Any without turns get zero counts, an empty audit and
    the hash of the empty string.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)),
        "\n",
    )
    report = aggregate_by_conversation(
        repaired_df, [*COUNT_COLUMNS, "audit"], {"repaired_sha256": lines}, "\n"
    )
    if conv_ids is None:
        return report
    ids_df = conv_ids.selectExpr("conv_id AS wanted").distinct()
    defaults = dict.fromkeys(COUNT_COLUMNS, F.lit(0)) | {
        "audit": F.lit(""),
        "repaired_sha256": F.sha2(F.lit(""), 256),
    }
    columns = (
        F.coalesce(name, default).alias(name) for name, default in defaults.items()
    )
    return ids_df.join(report, F.expr("wanted <=> conv_id"), "left").select(
        F.col("wanted").alias("conv_id"), *columns
    )


class _SegmentRepairer:
    """Executor-side repair logic for segments. Unsplit conversations lack the columns with cross-segment context."""

    def __init__(self, costs: EditCosts):
        self.closing = search.closing_costs(costs)
        self.step_of = {
            key: search.build_turn_step(*key, costs)
            for key in product(("s", "u", "a", ""), (None, *FAULTS))
        }

    def repair(self, segment: dict) -> dict:
        faults = _detect_faults(segment)
        entry_state = segment.get("entry", START)
        final_costs = (
            search.final_costs_for_state(segment["exit"])
            if "exit" in segment
            else self.closing
        )
        (path,) = search.find_min_cost_paths(
            self._steps(segment["turns"], faults), final_costs, [entry_state]
        )
        audit, cost, state = search.compose_transitions(path)
        if segment.get("is_last", True):
            audit = audit + search.CLOSING_EDITS[state]
            cost = cost + self.closing[state]

        turns = list(filter(None, [segment.get("previous"), *segment["turns"]]))
        fault_counts = Counter(faults)
        turn_numbers = [turn["turn"] for turn in turns if turn["turn"] is not None]
        return {fault: fault_counts[fault] for fault in FAULTS} | {
            "gaps": sum(
                max(current - previous - 1, 0)
                for previous, current in pairwise(turn_numbers)
            ),
            "illegal": sum(
                pair not in VALID_ROLE_TRANSITIONS
                for pair in pairwise(turn["role"][:1] for turn in turns)
            ),
            "cost": cost,
            "audit": audit,
            "turns": list(_apply_edits(segment["turns"], audit, entry_state)),
        }

    def crossings(self, parts: Iterator[dict]) -> Iterator[dict]:
        """Compose each segment into one step. Edits are omitted because transition order is enough to break ties."""
        for part in parts:
            step = search.compose_steps(
                self._steps(part["turns"], _detect_faults(part))
            )
            transitions = [
                [(transition.cost, transition.state) for transition in outgoing]
                for outgoing in step
            ]
            yield {
                "conv_id": part["conv_id"],
                "segment_id": part["segment_id"],
                "moves": transitions,
            }

    def states(self, conversations: Iterator[dict]) -> Iterator[dict]:
        """Yield each segment's entry and exit states on the minimum-cost repair path."""
        for parts in (conversation["parts"] for conversation in conversations):
            steps = [
                [[Transition("", **t) for t in outgoing] for outgoing in part["moves"]]
                for part in parts
            ]
            (path,) = search.find_min_cost_paths(steps, self.closing, [START])
            for part, (entry_state, exit_state) in zip(
                parts, pairwise([START, *(t.state for t in path)])
            ):
                yield {
                    "segment_id": part["segment_id"],
                    "entry": entry_state,
                    "exit": exit_state,
                }

    def _steps(self, turns: Sequence[dict], faults: Sequence[str | None]) -> list[Step]:
        keys = ((turn["role"][:1], fault) for turn, fault in zip(turns, faults))
        return [self.step_of.get(key) or self.step_of["", key[1]] for key in keys]


def _detect_faults(segment: dict) -> list[str | None]:
    turns = segment["turns"]
    if "firsts" in segment:
        first_positions = set(segment["firsts"] or ())
    else:
        first_positions = set(
            {
                (turn["role"], turn["text"]): i
                for i, turn in reversed(list(enumerate(turns)))
            }.values()
        )

    def classify_turn(position: int, text: str) -> str | None:
        if not (stripped := text.rstrip(WHITESPACE_CHARS)):
            return BLANK
        if position not in first_positions:
            return DUPLICATE
        return None if stripped[-1] in SENTENCE_ENDS else TRUNCATED

    return [
        classify_turn(position, turn["text"]) for position, turn in enumerate(turns)
    ]


def _apply_edits(turns: Sequence[dict], edits: str, state: int) -> Iterator[dict]:
    remaining_turns = iter(turns)
    for edit in edits:
        turn = {"text": ""} if edit == "I" else next(remaining_turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else search.EXPECTED_ROLE[state]
            state = (
                search.AFTER_SYSTEM
                if role.startswith("s")
                else search.STATE_AFTER_EXPECTED_ROLE[state]
            )
            yield {"role": role, "text": turn["text"]}


def _first_occurrences(parts: DataFrame) -> DataFrame:
    """Return, per segment, the positions where a (role, text) pair first occurs in the conversation."""
    turns = parts.select(
        "conv_id", "segment_id", F.posexplode("turns").alias("position", "turn")
    )
    grouped_turns = turns.groupBy(
        "conv_id", "turn.role", F.unhex(F.sha2("turn.text", 256))
    )
    first_positions = grouped_turns.agg(
        F.min(F.struct("segment_id", "position")).alias("first")
    ).select("first.*")
    return first_positions.groupBy("segment_id").agg(
        F.collect_list("position").alias("firsts")
    )


def _compute_boundary_states(parts: DataFrame, repairer: _SegmentRepairer) -> DataFrame:
    schema = f"{parts.select('conv_id', 'segment_id').schema.toDDL()}, moves array<array<struct<cost long, state int>>>"
    sorted_parts = F.sort_array(F.collect_list(F.struct("segment_id", "moves"))).alias(
        "parts"
    )
    conversations = (
        map_rows(parts, repairer.crossings, schema).groupBy("conv_id").agg(sorted_parts)
    )
    return map_rows(
        conversations, repairer.states, "segment_id bigint, entry int, exit int"
    )
