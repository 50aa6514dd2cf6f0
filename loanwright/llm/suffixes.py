"""Suffix order of a byte string by two-stage sorting, and neighbours' common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_order(data: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes, ordered by their first `depth` bytes at least.

    With a mask of wanted starts, only those and the ones needed to place them are returned.

    Only suffixes smaller than the one after them are sorted directly. Each of the others
    starts one byte before a smaller suffix, so one scan over the buckets of first bytes puts
    it in place. Within a bucket those others come first.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    text = np.frombuffer(data, np.uint8)
    changes = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    next_change = changes[np.searchsorted(changes, np.arange(n))]
    smaller = np.append(text, 0)[next_change] < np.append(text, 0)[np.minimum(next_change + 1, n)]
    smaller &= next_change < n - 1
    used = np.ones(n, bool)
    if wanted is not None:
        # A larger suffix is placed from the next one, and so on up to a directly sorted one.
        stops = np.append(np.flatnonzero(smaller), n - 1)
        starts = np.flatnonzero(wanted)
        steps = np.bincount(starts, minlength=n + 1) - np.bincount(stops[np.searchsorted(stops, starts)] + 1, minlength=n + 1)
        used = np.cumsum(steps)[:n] > 0
    direct = sorted(np.flatnonzero(smaller & used).tolist(), key=lambda i: data[i : i + depth])
    sizes = np.bincount(text[used], minlength=256)
    heads = (np.cumsum(sizes) - sizes).tolist()
    order = np.full(int(used.sum()), -1, np.int64)
    firsts = text[direct] if direct else np.zeros(0, np.uint8)
    placed = np.bincount(firsts, minlength=256)
    begin = np.cumsum(sizes) - placed
    within = np.arange(len(direct)) - (np.cumsum(placed) - placed)[firsts]
    order[begin[firsts] + within] = direct
    order, larger = order.tolist(), (~smaller & used).tolist()
    if used[n - 1]:
        order[heads[data[n - 1]]] = n - 1
        heads[data[n - 1]] += 1
    for at in range(len(order)):
        before = order[at] - 1
        if before >= 0 and larger[before]:
            first = data[before]
            order[heads[first]] = before
            heads[first] += 1
    return np.array(order, np.int64)


def common_prefixes(data: bytes, order: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to limit, of what each suffix shares with the one before it in the order."""
    text = np.frombuffer(data + bytes(1), np.uint8)
    shared = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    for depth in range(limit):
        a, b = order[active - 1] + depth, order[active] + depth
        inside = np.maximum(a, b) < len(data)
        active = active[inside & (text[np.minimum(a, len(data))] == text[np.minimum(b, len(data))])]
        if not len(active):
            break
        shared[active] += 1
    return shared
