"""Reference conversation repair that searches all edit sequences, tracking costs and audit strings as plain values."""

from __future__ import annotations

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise


def find_defects(rows: list[tuple]) -> list[str | None]:
    defects, seen = [], set()
    for _, role, text in rows:
        stripped = re.sub(r"[\x20\x09-\x0D]", "", text)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        defects.append(
            next((defect for defect, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return defects


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Find the cheapest repair with Dijkstra's algorithm, allowing any insertions and either role for any row."""
    defects = find_defects(rows)
    queue = [(0, "", 0, (), "")]
    best_by_state = {}
    while True:
        cost, audit, row_index, turns, initials = heappop(queue)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if row_index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        # An audit string that sorts later can still be optimal if the best one so far is its prefix.
        best_cost, best_audit = best_by_state.setdefault(
            (row_index, initials[-1:]), (cost, audit)
        )
        if cost > best_cost or not audit.startswith(best_audit):
            continue
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if row_index < len(rows):
            (_, original_role, text), penalty = (
                rows[row_index],
                defects[row_index] == "truncated",
            )
            edits.append((3, "D", 1, []))
            if defects[row_index] not in ("blank", "duplicate"):
                edits += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
                edits.append((penalty, "K", 1, [(original_role, text)]))
        for edit_cost, op, n_consumed, new_turns in edits:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in new_turns)
            heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    row_index + n_consumed,
                    (*turns, *new_turns),
                    next_initials,
                ),
            )


def sort_turns(rows: list[tuple]) -> list[tuple]:
    normalized = ((turn, role or "", text or "") for turn, role, text in rows)
    return sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def build_report(rows: list[tuple]) -> tuple:
    """Return gap, defect and illegal transition counts, plus the cost, audit and digest, for (turn, role, text) rows."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    defect_counts = map(find_defects(rows).count, ("blank", "duplicate", "truncated"))
    n_illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_repair(rows)
    return (
        n_gaps,
        *defect_counts,
        n_illegal,
        cost,
        audit,
        sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
