"""Cutting-stock patterns for a histogram of lengths, by column generation.

A pattern says how many pieces of each size class share one sequence. The
linear program over patterns starts with one pattern a class; a knapsack
dynamic program then prices the columns and adds the pattern that helps most,
until a bound shows that little is left to gain. Time and memory depend on the
number of classes alone, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``capacity``, and its value (unbounded knapsack)."""
    by_size = np.full(capacity + 1, -np.inf)
    by_size[sizes] = values
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        gain = by_size[1 : room + 1] + best[room - 1 :: -1]
        k = int(gain.argmax())
        best[room], taken[room] = (gain[k], k + 1) if gain[k] > best[room - 1] else (best[room - 1], 0)
    counts, room = np.zeros(capacity + 1, int), capacity
    while room:
        counts[taken[room]] += 1
        room -= taken[room] or 1
    return float(best[capacity]), counts[sizes]


def solve_relaxation(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 5e-4) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, not yet whole numbers, within ``gap`` of the fewest sequences."""
    m = len(sizes)
    patterns = np.diag(capacity // sizes).astype(float)
    inverse, uses = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns)
    while True:
        value, column = best_pattern(inverse.sum(0), sizes, capacity)
        if value <= 1 + gap:
            return patterns.astype(int), uses
        step = inverse @ column
        ratio = np.full(m, np.inf)
        np.divide(uses, step, out=ratio, where=step > 1e-9)
        out = int(ratio.argmin())
        uses = np.maximum(uses - ratio[out] * step, 0)
        uses[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = column


def whole_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``(pieces of each size, number of sequences)`` that together hold exactly the histogram's pieces.

    The relaxation's counts are rounded down. What that leaves, less than one
    use of each pattern, is packed largest first into the first gap that fits.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), int)
    if not len(sizes):
        return []
    demand = np.array([histogram[s] for s in sizes.tolist()])
    patterns, uses = solve_relaxation(sizes, demand.astype(float), capacity)
    times = np.floor(uses + 1e-6).astype(int)
    # Rounding errors of the solver must not use more pieces than there are.
    while (over := patterns @ times - demand).max() > 0:
        times[(patterns[over.argmax()] > 0) & (times > 0)] -= 1
    out = [({s: n for s, n in zip(sizes.tolist(), p.tolist(), strict=True) if n}, t) for p, t in zip(patterns.T, times.tolist(), strict=True) if t]
    rest: list[dict[int, int]] = []
    room: list[int] = []
    for size, left in zip(sizes[::-1].tolist(), (demand - patterns @ times)[::-1].tolist(), strict=True):
        for _ in range(left):
            at = next((i for i, r in enumerate(room) if r >= size), len(room))
            if at == len(room):
                rest.append({})
                room.append(capacity)
            rest[at][size] = rest[at].get(size, 0) + 1
            room[at] -= size
    return out + [(p, 1) for p in rest]
