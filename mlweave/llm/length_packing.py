"""Packing pieces of given lengths into as few sequences as possible, from the
histogram of their lengths alone.

A configuration is a multiset of lengths that fits one sequence.  The linear
program asks for the fewest configurations, in fractions, that cover every
length as often as it occurs.  It is solved by multiplicative weights: each
length has a price; a knapsack by dynamic programming prices configurations,
which gives the best one around every length at once; lengths that fall behind
in coverage become dearer and those ahead cheaper.  The fractions are then
rounded to whole configurations, as many as the pieces left can fill, and the
remainder is placed by best fit on the histogram.

All of this depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROUNDS = 4
STEP = 2.0


@dataclass
class Plan:
    """``copies[i]`` sequences hold the lengths ``configurations[i]``."""

    configurations: list[tuple[int, ...]]
    copies: list[int]
    bound: float
    """No packing has fewer sequences: the value of a dual solution."""


def _knapsack(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[
        np.ndarray, np.ndarray]:
    """Best total price for each capacity, and the length taken last (0: none)."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(int(lengths[0]), capacity + 1):
        fits = int(np.searchsorted(lengths, room, "right"))
        value = best[room - lengths[:fits]] + prices[:fits]
        k = int(value.argmax())
        if value[k] > best[room - 1]:
            best[room], last[room] = value[k], lengths[k]
        else:
            best[room] = best[room - 1]
    return best, last


def _filled(length: int, capacity: int, last: np.ndarray) -> tuple[int, ...]:
    """The best configuration that holds ``length``, longest first."""
    parts, room = [length], capacity - length
    while room > 0:
        if last[room] == 0:
            room -= 1
            continue
        parts.append(int(last[room]))
        room -= int(last[room])
    return tuple(sorted(parts, reverse=True))


def solve_fractions(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                    rounds: int = ROUNDS) -> tuple[dict[tuple[int, ...], float], float]:
    """Fractions of configurations that cover every length, and the best lower
    bound on the number of sequences that the prices have proved."""
    where = {int(length): k for k, length in enumerate(lengths)}
    prices = lengths / capacity
    covered = np.zeros(len(lengths))
    amounts: dict[tuple[int, ...], float] = {}
    bound = float((lengths * counts).sum()) / capacity
    for turn in range(1, rounds + 1):
        best, last = _knapsack(lengths, prices, capacity)
        bound = max(bound, float((prices * counts).sum() / best[capacity]))
        due = counts * turn / rounds
        for k in range(len(lengths) - 1, -1, -1):
            missing = due[k] - covered[k]
            if missing <= 1e-9:
                continue
            parts = _filled(int(lengths[k]), capacity, last)
            amount = missing / parts.count(int(lengths[k]))
            amounts[parts] = amounts.get(parts, 0.0) + amount
            for part in parts:
                covered[where[part]] += amount
        prices = prices * np.exp(-STEP * np.clip(covered / due - 1, 0, 1))
        prices = np.maximum(prices, lengths / capacity * 0.05)
    return amounts, bound


def _best_fit(left: dict[int, int], capacity: int) -> dict[tuple[int, ...], int]:
    """Best-fit decreasing on a histogram: equal sequences move as one."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    free = np.zeros(capacity + 1, dtype=bool)
    done: dict[tuple[int, ...], int] = {}

    def put(parts: tuple[int, ...], copies: int) -> None:
        room = capacity - sum(parts)
        if room == 0:
            done[parts] = done.get(parts, 0) + copies
        else:
            by_room.setdefault(room, []).append((parts, copies))
            free[room] = True

    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            ahead = free[length:]
            k = int(ahead.argmax())
            if not ahead[k]:
                each = capacity // length
                if full := count // each:
                    put((length,) * each, full)
                if count % each:
                    put((length,) * (count % each), 1)
                break
            room = length + k
            parts, copies = by_room[room].pop()
            free[room] = bool(by_room[room])
            each = min(room // length, count)
            used = min(copies, count // each)
            if copies > used:
                by_room[room].append((parts, copies - used))
                free[room] = True
            put(parts + (length,) * each, used)
            count -= used * each
    for groups in by_room.values():
        for parts, copies in groups:
            done[parts] = done.get(parts, 0) + copies
    return done


def plan_packing(histogram: dict[int, int], capacity: int, rounds: int = ROUNDS) -> Plan:
    """Whole configurations that hold exactly the pieces of ``histogram``."""
    left = {int(k): int(n) for k, n in histogram.items() if n > 0}
    if not left:
        return Plan([], [], 0.0)
    if min(left) < 1 or max(left) > capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    lengths = np.array(sorted(left))
    counts = np.array([left[int(k)] for k in lengths], dtype=float)
    amounts, bound = solve_fractions(lengths, counts, capacity, rounds)
    chosen: dict[tuple[int, ...], int] = {}
    for parts, amount in sorted(amounts.items(), key=lambda x: (-max(x[0]), -x[1])):
        needs = {p: parts.count(p) for p in set(parts)}
        copies = min(int(amount), *(left[p] // n for p, n in needs.items()))
        if copies > 0:
            chosen[parts] = copies
            for p, n in needs.items():
                left[p] -= n * copies
    for parts, copies in _best_fit({k: n for k, n in left.items() if n}, capacity).items():
        chosen[parts] = chosen.get(parts, 0) + copies
    return Plan(list(chosen), list(chosen.values()), bound)
