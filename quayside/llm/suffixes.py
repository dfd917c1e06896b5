"""Suffix arrays by induced sorting, and common prefixes, in numpy.

Induced sorting places a suffix when the one that starts a character later is reached, so it
looks strictly sequential. But a stretch of the array can be handled at once as long as it
places nothing inside itself; where it does, the stretch ends there and the next begins.
"""

from __future__ import annotations

import numpy as np


def _short(chars: np.ndarray, kinds: int) -> np.ndarray:
    """As 16-bit numbers where they fit: numpy sorts those in linear time."""
    return chars.astype(np.uint16) if kinds <= 1 << 16 else chars


def _induce(s: np.ndarray, sa: np.ndarray, edges: np.ndarray, wanted: np.ndarray, step: int) -> None:
    """Fills ``sa`` in scan direction ``step`` (1 or -1): the predecessor of each suffix found,
    if ``wanted``, goes to the next place (``edges``, by character) of its bucket."""
    n, at, size = len(s), 0 if step > 0 else len(s) - 1, 1 << 12
    while 0 <= at < n:
        stop = min(at + size, n) if step > 0 else max(at - size, -1)
        found = sa[at:stop] if step > 0 else sa[at:(stop if stop >= 0 else None):-1]
        where = np.flatnonzero(found > 0)
        before = found[where] - 1
        use = wanted[before]
        where, before = where[use], before[use]
        chars = s[before]
        order = np.argsort(_short(chars, len(edges)), kind="stable")
        ranked = chars[order]
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, int)
        nth = np.empty(len(chars), np.int64)
        nth[order] = np.arange(len(chars)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
        goal = edges[chars] + step * nth
        ahead = (goal - at) * step  # distance from the start of this stretch
        done = min(abs(stop - at), int(ahead.min())) if len(ahead) else abs(stop - at)
        now = where < done
        sa[goal[now]] = before[now]
        moved, count = np.unique(chars[now], return_counts=True) if len(edges) > 4096 else (slice(None), np.bincount(chars[now], minlength=len(edges)))
        edges[moved] += step * count
        at += step * done
        size = min(1 << 17, max(256, 2 * done))


def _by_doubling(s: np.ndarray) -> np.ndarray:
    """The same for a short row of symbols: ranks by 1, 2, 4, ... symbols until all differ."""
    rank, width = s.astype(np.int64), 1
    while True:
        ahead = np.r_[rank[width:] + 1, np.zeros(min(width, len(s)), np.int64)]
        keys = rank * (int(rank.max()) + 2) + ahead
        order = np.argsort(keys, kind="stable")
        new = np.cumsum(np.r_[0, np.diff(keys[order]) != 0])
        if new[-1] == len(s) - 1:
            return order
        rank[order] = new
        width *= 2


def suffix_array(s: np.ndarray, short: int = 1 << 19) -> np.ndarray:
    """Starts of the suffixes of ``s`` in order; its last value must be 0 and the only 0.

    The recursion ends at ``short`` symbols, where stretches get too small to pay.
    """
    n = len(s)
    if n == 1:
        return np.zeros(1, np.int64)
    # Classify: S if a suffix is smaller than the next one. Equal characters follow their successor.
    rise = np.sign(np.diff(s))
    last = np.where(rise != 0, np.arange(n - 1), n - 1)
    last = np.minimum.accumulate(last[::-1])[::-1]
    small = np.r_[np.r_[rise, 1][last] > 0, True]
    left_most = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(s)
    tails, heads = np.cumsum(sizes) - 1, np.cumsum(sizes) - sizes

    def induce(seeds: np.ndarray) -> np.ndarray:
        sa = np.full(n, -1, np.int64)
        chars = s[seeds]
        order = np.argsort(_short(chars, len(sizes)), kind="stable")
        counts = np.bincount(chars, minlength=len(sizes))
        place = np.arange(len(seeds)) - np.repeat(np.cumsum(counts) - counts, counts)
        sa[tails[chars[order]] - np.repeat(counts, counts) + 1 + place] = seeds[order]
        _induce(s, sa, heads.copy(), ~small, 1)
        sa[1:][(sa[1:] >= 0) & small[sa[1:]]] = -1
        _induce(s, sa, tails.copy(), small, -1)
        return sa

    sa = induce(left_most)
    # Name the substrings between leftmost-smaller positions by their order; equal ones alike.
    is_seed = np.zeros(n, bool)
    is_seed[left_most] = True
    ranked = sa[is_seed[sa]]
    length = np.zeros(n, np.int64)
    length[left_most] = np.r_[np.diff(left_most), 0]
    a, b = ranked[:-1], ranked[1:]
    same = length[a] == length[b]
    live, k = np.flatnonzero(same), 0
    while len(live):
        equal = s[a[live] + k] == s[b[live] + k]
        same[live[~equal]] = False
        live = live[equal & (k < length[a[live]])]
        k += 1
    names = np.empty(n, np.int64)
    names[ranked] = np.cumsum(np.r_[0, ~same])
    reduced = names[left_most]
    if reduced.max() + 1 == len(reduced):
        return induce(ranked)
    order = suffix_array(reduced, short) if len(reduced) > short else _by_doubling(reduced)
    return induce(left_most[order])


def common_prefixes(s: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per position of ``s``: length of the prefix shared with the suffix ranked before it,
    and where that suffix starts (-1 for the first).

    A position whose predecessors in both texts agree has one character less in common than
    the position before it; only the others are compared.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[sa[1:]] = sa[:-1]
    at = np.arange(n)
    carried = (at > 0) & (before > 0) & (s[at - 1] == s[np.maximum(before - 1, 0)])
    live = np.flatnonzero(~carried & (before >= 0))
    length = np.zeros(n, np.int64)
    while len(live):
        equal = s[live + length[live]] == s[before[live] + length[live]]
        live = live[equal]
        length[live] += 1
    end = np.maximum.accumulate(np.where(carried, 0, at + length))
    return np.maximum(end - at, 0), before
