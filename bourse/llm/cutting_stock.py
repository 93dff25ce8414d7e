"""Cutting-stock patterns by column generation.

How can pieces of given sizes be combined to fill as few bins as possible?
The linear program over all patterns (how many pieces of each size share a bin)
is solved without listing them: its prices say what a piece of each size is
worth, and a knapsack finds the pattern worth most, until none is worth more
than a bin.  The input is a histogram, so the work depends on the number of
sizes and not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

#: The linear program ends when no solution can use this share fewer bins.
GAP = 2e-3


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern and its value; sizes are 1 to len(prices), each used as often as it fits."""
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    sizes = np.flatnonzero(prices > 0) + 1
    for room in range(1, capacity + 1):
        fit = sizes[: np.searchsorted(sizes, room, side="right")]
        value[room] = value[room - 1]
        if len(fit):
            worth = value[room - fit] + prices[fit - 1]
            best = worth.argmax()
            if worth[best] > value[room]:
                value[room], taken[room] = worth[best], fit[best]
    pattern, room = np.zeros(len(prices), dtype=int), capacity
    while room:
        if taken[room]:
            pattern[taken[room] - 1] += 1
        room -= taken[room] or 1
    return value[capacity], pattern


def fractional_patterns(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often each is used, possibly a fraction, by the revised simplex method.

    ``demand[i] > 0`` pieces of each size i + 1 listed in the demand must be
    covered.  A column of -1 lets a size be covered more often than needed.
    """
    rows = np.flatnonzero(demand)
    m, need = len(rows), demand[rows].astype(float)
    columns = np.diag(capacity // (rows + 1)).astype(float)
    cost, inverse = np.ones(m), np.diag(1 / columns.diagonal())
    used = inverse @ need
    volume = need @ (rows + 1) / capacity
    while cost @ used > volume * (1 + GAP):
        duals = cost @ inverse
        prices = np.zeros(len(demand))
        prices[rows] = duals
        if duals.min() < -1e-9:
            entering, entering_cost = -np.eye(m)[duals.argmin()], 0.0
        else:
            value, pattern = best_pattern(prices, capacity)
            if value <= 1 + GAP:
                break
            entering, entering_cost = pattern[rows].astype(float), 1.0
        change = inverse @ entering
        grows = change > 1e-9
        ratio = np.where(grows, used / np.where(grows, change, 1), np.inf)
        leaving = ratio.argmin()
        used = np.maximum(used - ratio[leaving] * change, 0)
        used[leaving] = ratio[leaving]
        columns[:, leaving], cost[leaving] = entering, entering_cost
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    real = cost > 0
    patterns = np.zeros((real.sum(), len(demand)), dtype=int)
    patterns[:, rows] = columns[:, real].T.astype(int)
    return patterns, used[real]


def first_fit(demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns, each used once, that hold the given pieces, largest first into the first bin with room."""
    room, bins = np.zeros(0, dtype=int), []
    for size in np.repeat(np.arange(len(demand)), demand)[::-1]:
        fits = np.flatnonzero(room > size)
        if not len(fits):
            room, fits = np.append(room, capacity), [len(room)]
            bins.append(np.zeros(len(demand), dtype=int))
        bins[fits[0]][size] += 1
        room[fits[0]] -= size + 1
    return bins


def plan_bins(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """``(pattern, bins)``: whole numbers of bins whose patterns hold exactly the demanded pieces or a little more.

    ``demand[i]`` pieces have size i + 1.  The fractional solution is rounded
    down; the pieces left over, fewer than fill one bin per pattern, are placed
    one by one.
    """
    if not demand.any():
        return []
    plan = [(p, int(n + 1e-6)) for p, n in zip(*fractional_patterns(demand, capacity)) if n + 1e-6 >= 1]
    left = np.maximum(demand - sum((p * n for p, n in plan), np.zeros_like(demand)), 0)
    return plan + [(p, 1) for p in first_fit(left, capacity)]
