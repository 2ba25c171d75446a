"""Suffix arrays and common prefixes of a byte string, in numpy."""

from __future__ import annotations

import numpy as np


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for step in range(8):
        out = (out << np.uint64(8)) | padded[step : step + len(text)]
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by Larsson and Sadakane's refinement.

    Suffixes are sorted by their first eight bytes. Each round then sorts only the groups that
    are still tied, by the rank of what follows, which doubles the length that counts.
    """
    n = len(text)
    first = packed(text)
    order = np.argsort(first, kind="stable").astype(np.int32)
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = first[order[1:]] != first[order[:-1]]
    del first
    rank = np.zeros(n + 1, dtype=np.int64)  # one past the end ranks below all others
    groups = np.flatnonzero(fresh)
    rank[order] = np.repeat(groups, np.diff(np.r_[groups, n])) + 1
    tied = np.flatnonzero(~fresh | ~np.r_[fresh[1:], True]) if n else groups
    length = 8
    while len(tied):
        at = order[tied]
        key = (rank[at] << 32) | rank[np.minimum(at + np.int64(length), n)]
        sort = np.argsort(key, kind="stable")
        key, at = key[sort], at[sort]
        order[tied] = at
        fresh = np.r_[True, key[1:] != key[:-1]]
        groups = np.flatnonzero(fresh)
        rank[at] = np.repeat(tied[groups], np.diff(np.r_[groups, len(at)])) + 1
        tied = tied[~fresh | ~np.r_[fresh[1:], True]]
        length *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, how many bytes its suffix shares with the one before.

    Kasai's rule, in text order: if the bytes before two neighbouring suffixes are equal, the
    common prefix is one shorter than that of the position before. Only the other positions are
    compared, eight bytes at a time and all at once.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    at = np.flatnonzero(~follows)
    other, length = before[at], np.zeros(len(at), dtype=np.int64)
    eight = packed(text)
    open_ = np.flatnonzero(other >= 0)
    while len(open_):
        one, two = at[open_] + length[open_], other[open_] + length[open_]
        inside = np.maximum(one, two) < n
        open_, one, two = open_[inside], one[inside], two[inside]
        differ = eight[one] ^ eight[two]
        same = np.full(len(open_), 8)
        for step in range(8):
            same[differ >> np.uint64(8 * step) != 0] = 7 - step
        length[open_] += same
        open_ = open_[same == 8]
    length = np.minimum(length, n - np.maximum(at, other))
    counts = np.diff(np.r_[at, n])
    by_text = np.repeat(length + at, counts) - np.arange(n)
    return by_text[order]
