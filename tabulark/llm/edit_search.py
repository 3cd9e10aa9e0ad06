"""Minimum-cost edits that normalize a conversation to an optional system turn followed by user/assistant pairs.

Roles drive a four-state automaton. Each edit is encoded by its first letter: Delete, Insert, Keep or Rerole.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the expected role, the state after that role, and the edits needed to end the conversation.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_EDITS = ("", "II", "I", "")

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free, but a truncated turn that is not deleted adds `truncation_cost`."""

    rerole_cost: int = 1
    delete_cost: int = 2
    insert_cost: int = 5
    truncation_cost: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every cost must be positive")


class Transition(NamedTuple):
    """A transition across one step: its edits, their cost and the resulting state."""

    edits: str
    cost: int
    state: int


# The allowed transitions from each state, sorted by edit string in ASCII order.
Step = Sequence[Sequence[Transition]]


def build_turn_step(initial: str, fault: str | None, costs: EditCosts) -> Step:
    """Build the transitions for a turn whose role starts with the letter `initial`.

    Two consecutive insertions before a turn never help. An insertion before a deletion costs the same as one after it,
    which sorts first. So a transition is either a deletion, or a keep or rerole preceded by at most one insertion.
    """
    step = [[Transition("D", costs.delete_cost, state)] for state in STATES]
    if fault in (BLANK, DUPLICATE):
        return step
    for state, transitions in enumerate(step):
        for inserted, turn_state in (
            ("", state),
            ("I", STATE_AFTER_EXPECTED_ROLE[state]),
        ):
            cost = (
                len(inserted) * costs.insert_cost
                + (fault == TRUNCATED) * costs.truncation_cost
            )
            if initial == EXPECTED_ROLE[turn_state][0]:
                transitions.append(
                    Transition(
                        f"{inserted}K", cost, STATE_AFTER_EXPECTED_ROLE[turn_state]
                    )
                )
            else:
                transitions.append(
                    Transition(
                        f"{inserted}R",
                        cost + costs.rerole_cost,
                        STATE_AFTER_EXPECTED_ROLE[turn_state],
                    )
                )
            if initial == "s" and turn_state == START:
                transitions.append(Transition("K", cost, AFTER_SYSTEM))
    return [sorted(transitions) for transitions in step]


def closing_costs(costs: EditCosts) -> list[float]:
    """Return the cost of ending a conversation in each state."""
    return [len(edits) * costs.insert_cost for edits in CLOSING_EDITS]


def final_costs_for_state(target_state: int) -> list[float]:
    """Return terminal costs that only allow ending in `target_state`."""
    return [0 if state == target_state else math.inf for state in STATES]


def find_min_cost_paths(
    steps: Sequence[Step], final: Sequence[float], start_states: Iterable[int]
) -> list[list[Transition]]:
    """Return the minimum-cost path from each start state, with one transition per step and terminal costs `final`.

    The backward pass stores the cost-to-go at only about sqrt(n) checkpoints. The forward pass recomputes it one block
    at a time and takes the first optimal transition, so ties are broken by transition order.
    """
    block_size = max(math.isqrt(len(steps)), 1)
    block_starts = range(0, len(steps), block_size)
    checkpoints = [final]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            _costs_to_go(steps[start : start + block_size], checkpoints[-1])[0]
        )

    states = list(start_states)
    paths: list[list[Transition]] = [[] for _ in states]
    for start in block_starts:
        block = steps[start : start + block_size]
        for step, cost_to_go in zip(block, _costs_to_go(block[1:], checkpoints.pop())):
            for path_index, path in enumerate(paths):
                total_costs = [
                    cost + cost_to_go[state]
                    for _, cost, state in step[states[path_index]]
                ]
                path.append(
                    step[states[path_index]][total_costs.index(min(total_costs))]
                )
                states[path_index] = path[-1].state
    return paths


def compose_steps(steps: Sequence[Step]) -> Step:
    """Merge a non-empty sequence of steps into one whose transitions are the minimum-cost paths between state pairs."""
    composed: list[list[Transition]] = [[] for _ in STATES]
    for state in STATES:
        for transitions, path in zip(
            composed, find_min_cost_paths(steps, final_costs_for_state(state), STATES)
        ):
            if path[-1].state == state:
                transitions.append(compose_transitions(path))
    return [sorted(transitions) for transitions in composed]


def compose_transitions(path: Sequence[Transition]) -> Transition:
    """Merge a non-empty path into one transition with its concatenated edits, total cost and final state."""
    return Transition(
        "".join(edge.edits for edge in path),
        sum(edge.cost for edge in path),
        path[-1].state,
    )


def _costs_to_go(
    steps: Sequence[Step], final: Sequence[float]
) -> list[Sequence[float]]:
    """Return the minimum remaining cost from each state, before every step and after the last."""
    cost_vectors = [cost_to_go := final]
    for step in reversed(steps):
        cost_to_go = [
            min([cost + cost_to_go[state] for _, cost, state in transitions])
            for transitions in step
        ]
        cost_vectors.append(cost_to_go)
    return cost_vectors[::-1]
