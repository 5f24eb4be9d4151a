"""Find the minimum-cost edits that make a conversation's role sequence valid, using packed integer path weights.

A conversation is valid if it is empty, or consists of user/assistant turn pairs after at most one system turn. Each
row allows a set of moves between the states of this state machine, so the possible repairs are the paths of a DAG.

A path's weight is a single integer. The high digits hold the cost. The low digits are a fixed-width hexadecimal field
that encodes the path's audit string, left-aligned and zero-padded:

    cost 5, audit "KIKD", seven digits   ->   0x5_3231000

The digits sort in the same order as the letters, and the padding sorts first. The minimum weight is therefore the
cheapest path, with ties broken by audit order. It also encodes the entire path, so no backpointers are needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Digit codes for the audit letters D, I, K and R, and the cost of each edit.
DELETE, INSERT, KEEP, REROLE = "1234"
AUDIT_LETTERS = str.maketrans({DELETE: "D", INSERT: "I", KEEP: "K", REROLE: "R"})
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# Maps each state to its expected role and next state. A system turn is also allowed, but only at the start.
_ROLE_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


class Move(NamedTuple):
    """A state transition for one step. The `digits` of moves from the same state are prefix-free."""

    source: int
    target: int
    cost: int
    digits: str


Step = Sequence[Move]

# Two consecutive inserts are never optimal: they are either redundant or follow a lone system turn, which is cheaper
# to delete. So there is at most one insert before each row, and one in this closing step after the last row.
CLOSING_MOVES = (
    Move(START, DONE, 0, ""),
    Move(AFTER_ASSISTANT, DONE, 0, ""),
    Move(AFTER_USER, DONE, EDIT_COSTS[INSERT], INSERT),
)


def row_moves(initial: str, fault: str | None) -> Step:
    """Return the moves for a row whose role starts with `initial`. Blank and duplicate rows can only be deleted."""
    moves = [
        Move(state, state, EDIT_COSTS[DELETE], DELETE) for state in _ROLE_TRANSITIONS
    ]
    if fault in (BLANK, DUPLICATE):
        return moves
    penalty = TRUNCATION_COST if fault == TRUNCATED else 0
    for source, (_, after_insert) in _ROLE_TRANSITIONS.items():
        for prefix, (role, target) in (
            ("", _ROLE_TRANSITIONS[source]),
            (INSERT, _ROLE_TRANSITIONS[after_insert]),
        ):
            digits = prefix + (KEEP if initial == role[0] else REROLE)
            moves.append(
                Move(source, target, penalty + sum(map(EDIT_COSTS.get, digits)), digits)
            )
    return (
        [*moves, Move(START, AFTER_SYSTEM, penalty, KEEP)] if initial == "s" else moves
    )


def compute_min_weights(steps: Sequence[Step], end: int) -> dict[int, int]:
    """Compute the minimum path weight from each state that can reach `end`, using backward dynamic programming."""
    audit_bits = _audit_bits(steps)
    weights = {end: 0}
    for moves in reversed(steps):
        suffixes = {
            state: _unpack_weight(weight, audit_bits)
            for state, weight in weights.items()
        }
        weights = {}
        for source, target, cost, digits in moves:
            if target in suffixes:
                suffix_cost, suffix_audit = suffixes[target]
                audit = (
                    int(digits or "0", 16) << audit_bits | suffix_audit
                ) >> 4 * len(digits)
                weight = (cost + suffix_cost) << audit_bits | audit
                weights[source] = min(weight, weights.get(source, weight))
    return weights


def find_best_path(steps: Sequence[Step], start: int, end: int) -> list[Move]:
    """Return the minimum-weight path as one move per step. A path to `DONE` also includes the closing move."""
    steps = [*steps, CLOSING_MOVES] if end == DONE else steps
    audit_bits = _audit_bits(steps)
    audit = f"{_unpack_weight(compute_min_weights(steps, end)[start], audit_bits)[1]:0{audit_bits // 4}x}"
    path, state, offset = [], start, 0
    for moves in steps:
        path.append(
            next(
                move
                for move in moves
                if move.source == state and audit.startswith(move.digits, offset)
            )
        )
        state, offset = path[-1].target, offset + len(path[-1].digits)
    return path


def compose_steps(steps: Sequence[Step]) -> Step:
    """Collapse `steps` into one step holding the best path per state pair, with its audit rank as a single digit.

    Paths from the same state to different targets diverge within these steps, so the rank breaks ties the same way as
    the full audit.
    """
    paths_by_source: dict[int, list[tuple[int, int, int]]] = {}
    for target in _ROLE_TRANSITIONS:
        for source, weight in compute_min_weights(steps, target).items():
            cost, audit = _unpack_weight(weight, _audit_bits(steps))
            paths_by_source.setdefault(source, []).append((audit, target, cost))
    return [
        Move(source, target, cost, str(rank))
        for source, paths in paths_by_source.items()
        for rank, (_, target, cost) in enumerate(sorted(paths), 1)
    ]


def path_to_turns(path: Sequence[Move]) -> list[tuple[int | None, str | None]]:
    """Return the source row index (None if inserted) and new role (None if unchanged) of each repaired turn."""
    turns = []
    for row_index, (state, _, _, digits) in enumerate(path):
        for digit in digits.replace(DELETE, ""):
            role, state = _ROLE_TRANSITIONS[state]
            turns.append(
                (
                    None if digit == INSERT else row_index,
                    None if digit == KEEP else role,
                )
            )
    return turns


def _audit_bits(steps: Sequence[Step]) -> int:
    """Return the bit width of the audit field, allowing two hexadecimal digits per step."""
    return 4 * 2 * len(steps)


def _unpack_weight(weight: int, audit_bits: int) -> tuple[int, int]:
    return weight >> audit_bits, weight & ((1 << audit_bits) - 1)
