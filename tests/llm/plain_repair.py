"""Pure Python reference implementation for repairing a single conversation."""

import re
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")
ROLES = ("user", "assistant")


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = (text or "").strip(" \t\n\v\f\r")
        if not stripped:
            faults.append("blank")
        else:
            faults.append(
                "duplicate"
                if (role, text) in seen
                else None if stripped[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return faults


def find_min_cost_repair(
    turns: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple[str, ...]]:
    """Search edit sequences by cost, then audit string, until the roles match `VALID_ROLE_PATTERN`."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, lines = heappop(queue)
        if position == len(turns) and VALID_ROLE_PATTERN.fullmatch(initials):
            return cost, audit, lines
        if (position, initials[-2:]) in visited or not any(
            VALID_ROLE_PATTERN.fullmatch(initials + suffix)
            for suffix in ("", "a", "ua")
        ):
            continue
        visited.add((position, initials[-2:]))
        candidates = [("I", 2, role, "") for role in ROLES]
        if position < len(turns):
            (_, original_role, text), penalty = (
                turns[position],
                faults[position] == "truncated",
            )
            heappush(queue, (cost + 3, audit + "D", position + 1, initials, lines))
            if faults[position] not in ("blank", "duplicate"):
                candidates += [
                    ("K", penalty, original_role or "?", text),
                    *(("R", 2 + penalty, role, text) for role in ROLES),
                ]
        for edit, edit_cost, role, text in candidates:
            next_state = (
                position + (edit != "I"),
                initials + role[0],
                (*lines, f"{role}:{text}"),
            )
            heappush(queue, (cost + edit_cost, audit + edit, *next_state))


def build_report(turns: list[tuple]) -> tuple:
    """Return (gaps, blank, duplicate, truncated, illegal, cost, audit, digest) for (turn, role, text) rows."""
    turns = sorted(
        turns, key=lambda turn: [(value is not None, value) for value in turn]
    )
    faults = detect_faults(turns)
    turn_numbers = {number for number, _, _ in turns} - {None}
    cost, audit, lines = find_min_cost_repair(turns, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or "?")[0] for _, role, _ in turns)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )
