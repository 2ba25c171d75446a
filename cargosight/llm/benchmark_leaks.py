"""Benchmark items in a corpus, verbatim or edited, by embedding edit distance.

Texts are compared word by word, without case and signs. A random walk over a window (the CGK
embedding) copies the word it stands on at each step and moves on or stays by a random bit of that
word, so that after an edit the walks over two texts soon fall into step again: texts at a small
edit distance give sequences that agree at most steps. A few sampled steps make a hash, and windows
and items that agree in one of many such hashes are compared exactly.

Only windows as long as an item are embedded, where they can match. By the q-gram lemma, a window
that needs at most k edits shares all but 3k of the item's groups of three words. Shared groups are
counted for each item by itself, and every window that shares enough with some item is a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.exchange import among
from cargosight.llm.textblocks import Rolling, Words, mix, slices, text_bytes

#: Walks over each window, and sampled steps that make a walk's hash. Together they find nine in ten
#: items at the lowest similarity, and nearly all at a higher one.
WALKS, STEPS = 48, 2
#: Bytes of benchmark text that one pass over the corpus looks for; a larger benchmark takes more passes.
TEXT_PER_PASS = 16 << 20
#: Shorter items could stand in any text and are not looked for.
LEAST_WORDS = 8
#: Pairs of a group in the texts and an item that holds it, and words of windows, that are held at once.
PAIRS, WORDS_AT_ONCE = 1 << 20, 1 << 18
_GROUP = 3

_BETWEEN = np.ones(256, bool)
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RESULT = "doc_id bigint, item_id bigint, similarity double, start bigint, length bigint"


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of each text's first word."""
    data, offsets = text_bytes(part.column("text"))
    words = Words(_LOWER[data], offsets, _BETWEEN)
    return words.hashes(), words.first


def walk_hashes(windows: np.ndarray) -> np.ndarray:
    """A hash per window (rows) and walk (columns), for windows of one length; zeros may fill a short one."""
    count, size = windows.shape
    random = np.random.default_rng(size)
    sampled = np.sort(np.array([random.choice(2 * size, STEPS, replace=False) for _ in range(WALKS)]), axis=1)
    padded = np.concatenate([windows, np.zeros((count, 2 * size), np.uint64)], axis=1)
    at, rows = np.zeros((count, WALKS), np.int64), np.arange(count)[:, None]
    out = np.zeros((count, WALKS), np.uint64) + np.arange(WALKS, dtype=np.uint64)
    for step in range(int(sampled.max()) + 1):
        here = padded[rows, at]
        takes = (sampled == step).any(axis=1)
        out[:, takes] = mix(out[:, takes] ^ here[:, takes])
        odd = random.integers(0, 1 << 63, WALKS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        at += (mix(here * odd) >> np.uint64(63)).astype(np.int64)
    return out


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits from ``item`` to any stretch of ``text``, and its start and end."""
    n = len(text)
    places = np.arange(n + 1)
    cost, start = np.zeros(n + 1, np.int64), places.copy()
    for word in item:
        # Edits and start in one number, so that the running minimum carries the start along.
        packed = np.minimum(cost + 1 << 32 | start, np.r_[cost[0] + 1 << 32 | start[0], cost[:-1] + (text != word) << 32 | start[:-1]])
        packed = np.minimum.accumulate(packed - (places << 32)) + (places << 32)
        cost, start = packed >> 32, packed & 0xFFFFFFFF
    end = int(cost.argmin())
    return int(cost[end]), int(start[end]), end


class _Items:
    """Benchmark items with what is needed to find them."""

    def __init__(self, ids: list, texts: list[str], similarity: float):
        hashes, first = _words(pa.record_batch([pa.array(texts, pa.string())], ["text"]))
        self.ids, self.similarity = ids, similarity
        self.words = np.split(hashes, first[1:-1])
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        #: Groups that a window with an item shares with it at least.
        self.least = np.array([max(n - _GROUP + 1 - _GROUP * self.edits(k), 1) for k, n in enumerate(self.sizes)], np.int64)
        self.walks = np.zeros((len(ids), WALKS), np.uint64)
        asked = np.flatnonzero(self.sizes >= LEAST_WORDS)
        for size in np.unique(self.sizes[asked]):
            own = asked[self.sizes[asked] == size]
            self.walks[own] = walk_hashes(np.stack([self.words[k] for k in own]))
        groups = [np.unique(Rolling(self.words[k]).grams(_GROUP)) for k in asked]
        held, holders = np.concatenate([np.zeros(0, np.uint64), *groups]), np.repeat(asked, [len(x) for x in groups])
        order = np.argsort(held, kind="stable")
        #: Sorted groups, and the items that hold them: those of group g are holders[begins[g]:begins[g + 1]].
        self.groups, begins = np.unique(held[order], return_index=True)
        self.begins, self.holders = np.r_[begins, len(held)], holders[order]
        self.maybe = np.zeros(1 << 22, bool)  # by a hash's first bits; most words of a corpus end here
        self.maybe[(self.groups >> np.uint64(42)).astype(np.int64)] = True

    def edits(self, item: int) -> int:
        """Edited words at which an item still counts as found."""
        return int((1 - self.similarity) * len(self.words[item]) + 1e-9)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, similarity, start and length of each match in a block of texts."""
        groups = Rolling(hashes).grams(_GROUP)
        at = np.flatnonzero(self.maybe[(groups >> np.uint64(42)).astype(np.int64)])
        at = at[among(groups[at], self.groups)]
        doc = np.searchsorted(first, at, "right") - 1
        at = at[at + _GROUP <= first[doc + 1]]
        if not len(at):
            return
        held, longest = np.searchsorted(self.groups, groups[at]), int(self.sizes.max())
        pairs = np.r_[0, np.cumsum(self.begins[held + 1] - self.begins[held])]
        begin = 0
        while begin < len(at):
            end = max(int(np.searchsorted(pairs, pairs[begin] + PAIRS, "right")) - 1, begin + 1)
            low, high = at[begin], at[end] if end < len(at) else len(hashes)
            own = slice(begin, int(np.searchsorted(at, high + longest)))
            # Windows that start before the first group belong to the first part.
            yield from self._compare(*self._places(at[own], held[own], first, low if begin else 0, high), hashes, first)
            begin = end

    def _places(self, at: np.ndarray, held: np.ndarray, first: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, and from where to where windows start that share enough groups with each.

        ``at`` and ``held`` are the places and numbers of groups in the texts. Each item is counted by itself,
        so that text near it that shares more with another one makes no difference.
        """
        count = self.begins[held + 1] - self.begins[held]
        item = self.holders[np.arange(count.sum()) + np.repeat(self.begins[held] - np.cumsum(count) + count, count)]
        order = np.argsort(item, kind="stable")
        item, last = item[order], np.repeat(at, count)[order]
        doc = np.searchsorted(first, last, "right") - 1
        span, back = self.sizes[item] - _GROUP + 1, np.arange(len(item)) - self.least[item] + 1
        enough, back = back >= 0, np.maximum(back, 0)
        enough &= (item[back] == item) & (doc[back] == doc) & (last - last[back] < span)
        item, doc, begin, end = item[enough], doc[enough], (last - span + 1)[enough], last[back[enough]] + 1
        begin, end = np.maximum(begin, np.maximum(first[doc], low)), np.minimum(end, high)
        some = begin < end
        item, doc, begin, end = item[some], doc[some], begin[some], end[some]
        if not len(item):
            return item, begin, end
        new = np.r_[True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1]), True]
        return item[new[:-1]], begin[new[:-1]], end[new[1:]]

    def _alike(self, item: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int, hashes: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Whether a walk over some window of this size, from ``begin`` on and before ``end``, agrees with the item's.

        Windows are embedded from the middle outwards, where an item mostly is, until one agrees or none is left.
        """
        found, left, done = np.zeros(len(item), bool), np.arange(len(item)), 0
        while len(left):
            tried = np.arange(done, 2 * done + 1)
            start = ((begin + end - 1) // 2)[left, None] + np.where(tried % 2, tried + 1, -tried) // 2
            row, column = np.nonzero((start >= begin[left, None]) & (start < end[left, None]))
            start, row = start[row, column], left[row]
            for block in range(0, len(row), max(WORDS_AT_ONCE // size, 1)):
                own = slice(block, block + max(WORDS_AT_ONCE // size, 1))
                place = start[own, None] + np.arange(size)
                text = np.where(place < stop[row[own], None], hashes[np.minimum(place, len(hashes) - 1)], 0)
                found[row[own][(walk_hashes(text) == self.walks[item[row[own]]]).any(axis=1)]] = True
            done = 2 * done + 1
            left = left[~found[left] & ((end - begin)[left] >= done)]
        return found

    def _compare(self, item: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray, first: np.ndarray):
        """The best match of each item among those that start in its windows, if it is good enough."""
        doc = np.searchsorted(first, begin, "right") - 1
        for size in np.unique(self.sizes[item]):
            own = np.flatnonzero(self.sizes[item] == size)
            for k in own[self._alike(item[own], begin[own], end[own], int(size), hashes, first[doc[own] + 1])].tolist():
                most = self.edits(item[k])
                edits, start, stop = best_match(self.words[item[k]], hashes[begin[k] : min(end[k] - 1 + size + most, first[doc[k] + 1])])
                if edits <= most:
                    yield int(doc[k]), int(item[k]), 1 - edits / int(size), int(begin[k] - first[doc[k]]) + start, stop - start


def _passes(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= TEXT_PER_PASS:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Where ``docs`` (``doc_id``, ``text``) hold items of ``benchmark`` (``item_id``, ``text``).

    Returns a row for each document and item with the best match: ``similarity`` (1 less the edited
    share of the item's words, at least that asked for) and the ``start`` and ``length`` of the match in
    words. Documents without one give no row, as do null texts and items of fewer than eight words.
    Rows without an id are reported with a null one.
    """
    found = None
    for ids, texts in _passes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))  # of bounded size

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = _Items(*shared.value, similarity)
            for part in slices(batches):
                best = {}
                for doc, item, *match in items.find(*_words(part)):
                    best[doc, item] = max(best.get((doc, item), [0]), match)
                own = part.column("doc_id").to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": own[doc], "item_id": items.ids[item], "similarity": s, "start": a, "length": n} for (doc, item), (s, a, n) in best.items()],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("length", pa.int64())]))

        matches = docs.select("doc_id", "text").mapInArrow(search, _RESULT)
        found = matches if found is None else found.unionByName(matches)
    return found


def remove_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item.

    Rows are told apart by id and text together, so those without an id are judged like all others.
    """
    row = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(row.alias("doc_id"), "text"), benchmark, similarity).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(leaks, row == F.col("leaking"), "left_anti")
