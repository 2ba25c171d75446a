"""Repeated passages across documents, found by the hashes of their word windows.

Documents are dealt into blocks, and each block is indexed by the hashes of its word windows. Every
window of a document is looked up by itself in the indexes of all blocks, so neighbouring windows may
be known from different documents. Words in no window that an earlier document holds are kept.

Only windows that can repeat are put in the index. Each window has an anchor, the least hash
among its half-size word groups; equal windows have equal anchors, and most anchors occur in
one block only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargosight.llm import exchange
from cargosight.llm.textblocks import Rolling, Words, covered, mix, slices, sliding_min, text_bytes, window_starts

_LAST = np.iinfo(np.int64).max
_RESULT = "doc_id bigint, n_words bigint, kept_text string, spans array<struct<start:bigint,length:bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))


def _ordered(rows: pa.Table) -> pa.Table:
    """Rows by ascending id, so that the first window of equal ones has the smallest id."""
    return rows.select(["doc_id", "text"]).sort_by("doc_id")


def _windows(rows: pa.Table, size: int, anchors: bool):
    """For each slice of the rows: its words, which words start a window, the windows' hashes,
    the ids of their documents and, if asked for, their anchors."""
    for part in slices(rows.to_batches()):
        words = Words(*text_bytes(part.column("text")))
        rolling = Rolling(words.hashes())
        whole = rolling.grams(size)
        starts = window_starts(words.first, size)
        at = starts[: len(whole)]
        ids = part.column("doc_id").fill_null(_LAST).to_numpy(zero_copy_only=False)
        least = mix(sliding_min(rolling.grams((size + 1) // 2), size // 2 + 1)[at]) if anchors else None  # least hashes are all small; mixed, they spread over the buckets
        yield part, words, starts, whole[at], np.repeat(ids, words.counts())[: len(whole)][at], least


def remove_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every word in a run of ``size`` words that also starts in a document with a smaller id.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_words``, ``kept_text`` (the words left, joined by one space) and ``spans``
    (start and length in words of each removed stretch). Passages are judged on the input, not on
    what is left. A null text has no words. Rows that share an id never count as earlier than each
    other; rows without an id are compared with all others but nothing is compared with them.
    """
    total = exchange.text_size(docs)
    buckets = exchange.bucket_count(total)
    blocks = exchange.in_blocks(docs, total)

    def anchors(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        found = [least for *_, least in _windows(rows, size, anchors=True)]
        return exchange.messages(key[0].as_py(), np.unique(np.concatenate(found)), None, buckets)

    def windows(key: tuple[pa.Scalar, ...], rows: pa.Table, shared: pa.Table) -> pa.Table:
        shared, hashes, ids = exchange.received(shared), [], []
        for *_, whole, owner, least in _windows(_ordered(rows), size, anchors=True) if len(shared) else ():
            can = exchange.among(least, shared)
            hashes.append(whole[can])
            ids.append(owner[can])
        keys, first = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_index=True)
        return exchange.messages(key[0].as_py(), keys, np.concatenate([np.zeros(0, np.int64), *ids])[first], buckets)

    def factor(key: tuple[pa.Scalar, ...], rows: pa.Table, earlier: pa.Table) -> pa.Table:
        rows, earlier = _ordered(rows), exchange.received(earlier)
        parts = list(_windows(rows, size, anchors=False))
        hashes = np.concatenate([np.zeros(0, np.uint64), *(x[3] for x in parts)])
        ids = np.concatenate([np.zeros(0, np.int64), *(x[4] for x in parts)])
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        known = exchange.among(hashes, earlier) | (ids[first][which] < ids)
        out, at = [], 0
        for part, words, starts, own, *_ in parts:
            starts[starts] = known[at : at + len(own)]
            at += len(own)
            out.append(_without(part, words, covered(starts, size)))
        return pa.concat_tables(out)

    sent = blocks.groupBy("block").applyInArrow(anchors, exchange.MESSAGE)
    shared = exchange.answers(sent, exchange.held_elsewhere)
    sent = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(windows, exchange.MESSAGE)
    earlier = exchange.answers(sent, exchange.held_earlier)
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(factor, _RESULT)


def _without(part: pa.RecordBatch, words: Words, gone: np.ndarray) -> pa.Table:
    """The result rows of a slice, given which of its words go."""
    kept = np.flatnonzero(~gone)
    doc = np.repeat(np.arange(len(part)), words.counts())
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    keep = np.cumsum(edges[:-1], dtype=np.int8) > 0
    # One space follows each kept word but the last of its document; the input has white space there.
    follows = kept[:-1][doc[kept[1:]] == doc[kept[:-1]]]
    data = words.data.copy()
    data[words.ends[follows]] = 32
    keep[words.ends[follows]] = True
    sizes = np.r_[0, np.cumsum(keep)][words.offsets]
    text = pa.StringArray.from_buffers(len(part), pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[keep]))
    # Removed stretches, cut where a document ends.
    fresh = np.r_[True, doc[1:] != doc[:-1]] if len(doc) else np.zeros(0, bool)
    begins = np.flatnonzero(gone & (fresh | np.r_[True, ~gone[:-1]][: len(gone)]))
    ends = np.flatnonzero(gone & np.r_[fresh[1:] | ~gone[1:], True][: len(gone)]) + 1
    spans = pa.StructArray.from_arrays([pa.array(begins - words.first[doc[begins]]), pa.array(ends - begins)], ["start", "length"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first).astype(np.int32)), spans)
    return pa.table([part.column("doc_id"), pa.array(words.counts()), text, lists.cast(_SPANS)], ["doc_id", "n_words", "kept_text", "spans"])
