"""Repeated byte strings anywhere in a corpus, found with suffix arrays.

Documents are dealt into shards. Each shard builds a suffix array over the text that can repeat,
reads repeats within the shard from the common prefixes of neighbouring suffixes, and sends one
fingerprint for each distinct string, sorted, to be merged with the other shards' by binary search.

What can repeat is known beforehand. Each window of ``size`` bytes has an anchor, the least hash
among its short byte groups, and successive windows with one anchor form a stretch of text. Equal
windows have equal anchors. So a stretch whose anchor occurs nowhere else is unique, and one that
occurs elsewhere as a whole repeats as a whole; only where stretches share an anchor but differ,
at the edges of repeats, do single windows have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cargosight.llm import exchange
from cargosight.llm.suffix_array import common_prefixes, suffix_array
from cargosight.llm.textblocks import Rolling, byte_codes, covered, mix, slices, sliding_min, text_bytes, window_starts

SHARD_BYTES = 4 << 20
_RESULT = "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start:bigint,length:bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
#: Bits of a stretch's hash that hold the answer about it.
_REPEATS, _COMPARE = np.uint64(1), np.uint64(2)
_HASH = ~np.uint64(3)
_BREAK = 0xFF  # occurs in no UTF-8 text


def _ordered(rows: pa.Table) -> pa.Table:
    """The same order each time a shard is read, so that positions keep their meaning."""
    return rows.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _stretches(rows: pa.Table, size: int) -> np.ndarray:
    """Anchor, hash, first window and last window of each stretch, as the rows of an array."""
    found, base = [np.zeros((4, 0), np.uint64)], 0
    group = max(size // 3, 1)
    for part in slices(rows.to_batches()):
        data, offsets = text_bytes(part.column("text"))
        rolling = Rolling(byte_codes(data))
        at = np.flatnonzero(window_starts(offsets, size))
        if len(at):
            grams = rolling.grams(group)
            least = sliding_min(grams, size - group + 1)[at]
            # Another anchor, a gap, or an anchor that just left the window and occurs in it again.
            fresh = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (grams[at[:-1]] == least[:-1])])
            start, last = at[fresh], at[np.r_[fresh[1:], len(at)] - 1]
            found.append(np.stack([mix(least[fresh]), rolling.spans(start, last + size) & _HASH, (start + base).astype(np.uint64), (last + base).astype(np.uint64)]))
        base += len(data)
    return np.concatenate(found, axis=1)


def _compare_stretches(anchors: list[np.ndarray], hashes: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Tell shards which of their stretches repeat elsewhere, and which hold windows to compare.

    Of shards with the same stretch, one sends its windows; a hash picks it, so that the work spreads.
    """
    anchor, hash_ = np.concatenate(anchors), np.concatenate(hashes).view(np.uint64)
    shard = np.repeat(np.arange(len(anchors), dtype=np.uint64), [len(x) for x in anchors])
    order = np.lexsort((mix(hash_ + shard), hash_, anchor))
    anchor, hash_ = anchor[order], hash_[order]
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    new = new_anchor | np.r_[True, hash_[1:] != hash_[:-1]]
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor))
    mixed = (kinds > 1)[np.cumsum(new_anchor) - 1]
    shared = ~new | ~np.r_[new[1:], True]
    answer = np.zeros(len(order), np.uint64)
    answer[order] = np.where(shared, _REPEATS, np.uint64(0)) | np.where(mixed & new, _COMPARE, np.uint64(0)) | hash_
    for own in np.split(answer, np.cumsum([len(x) for x in anchors])[:-1]):
        yield own[own & ~_HASH != 0]


def _runs(marks: np.ndarray) -> np.ndarray:
    """Start and end of each run of marked positions, one pair after the other."""
    return np.flatnonzero(np.diff(np.r_[False, marks, False].astype(np.int8)))


def _marked(runs: np.ndarray, n: int) -> np.ndarray:
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, runs[::2], 1)
    np.add.at(edges, runs[1::2], -1)
    return np.cumsum(edges[:-1]) > 0


def _distinct(text: np.ndarray, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the distinct windows, sorted, and which windows occur twice or more here."""
    runs = _runs(windows)
    pieces = [np.r_[text[a : b + size - 1], np.uint8(_BREAK)] for a, b in zip(runs[::2], runs[1::2], strict=True)]
    if not pieces:
        return np.zeros(0, np.uint64), np.zeros(len(text), bool)
    joined = np.concatenate(pieces)
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    order = suffix_array(joined)
    like = common_prefixes(joined, order) >= size  # the window at this place equals that before it
    home = np.full(len(joined), -1, dtype=np.int64)
    for a, b, at in zip(runs[::2], runs[1::2], starts, strict=True):
        home[at : at + b - a] = np.arange(a, b)
    home = home[order]
    twice = np.zeros(len(text), bool)
    twice[home[(home >= 0) & (like | np.r_[like[1:], False])]] = True
    one = order[(home >= 0) & ~like].astype(np.int64)
    return np.sort(Rolling(byte_codes(joined)).spans(one, one + size)), twice


def remove_repeated_strings(docs: DataFrame, size: int = 200) -> DataFrame:
    """Remove every byte in a string of ``size`` bytes that also starts anywhere else, in any document.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_bytes`` (of the UTF-8 text), ``kept`` (the bytes left, which may cut a character)
    and ``spans`` (start and length of each removed run). Strings are judged on the input, so all
    copies go, the first one too, and they never cross documents. A null text counts as empty; ids may
    be null or repeat.
    """
    total = exchange.text_size(docs)
    buckets = exchange.bucket_count(total)
    shards = exchange.in_blocks(docs, total, SHARD_BYTES)

    def anchors(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        anchor, hash_, *_ = _stretches(_ordered(rows), size)
        order = np.lexsort((hash_, anchor))
        anchor, hash_ = anchor[order], hash_[order]
        new = np.r_[True, hash_[1:] != hash_[:-1]][: len(order)]
        return exchange.messages(key[0].as_py(), anchor[new], hash_[new].view(np.int64), buckets)

    def windows(key: tuple[pa.Scalar, ...], rows: pa.Table, told: pa.Table) -> pa.Table:
        rows, told = _ordered(rows), exchange.received(told)
        text = np.concatenate([text_bytes(x)[0] for x in rows["text"].chunks] or [np.zeros(0, np.uint8)])
        _, hash_, first, last = _stretches(rows, size)
        runs = np.stack([first, last + np.uint64(1)], axis=1).astype(np.int64)
        _, one, which, times = np.unique(hash_, return_index=True, return_inverse=True, return_counts=True)
        repeats = (times > 1)[which] | exchange.among(hash_, told[told & _REPEATS != 0] & _HASH)
        compare = np.zeros(len(hash_), bool)
        compare[one] = exchange.among(hash_[one], told[told & _COMPARE != 0] & _HASH)
        keys, twice = _distinct(text, _marked(runs[compare].ravel(), len(text)), size)
        known = _marked(runs[repeats].ravel(), len(text)) | twice
        unsure = _marked(runs[compare].ravel(), len(text)) & ~known
        known, unsure = _runs(known), _runs(unsure)
        note = np.r_[len(known), known, unsure].tobytes()
        return exchange.messages(key[0].as_py(), keys, None, buckets, note)

    def cut(key: tuple[pa.Scalar, ...], rows: pa.Table, told: pa.Table) -> pa.Table:
        rows = _ordered(rows)
        note = np.concatenate([np.zeros(0, np.int64), *exchange.numbers(told["note"], np.int64)])
        known, unsure = note[1 : 1 + note[0]], note[1 + note[0] :]
        shared, out, base = exchange.received(told), [], 0
        marks = _marked(known, rows["text"].nbytes + 1)
        unsure = np.flatnonzero(_marked(unsure, len(marks)))
        for part in slices(rows.to_batches()):
            data, offsets = text_bytes(part.column("text"))
            here = unsure[np.searchsorted(unsure, base) : np.searchsorted(unsure, base + len(data))] - base
            starts = marks[base : base + len(data)]
            starts[here] = exchange.among(Rolling(byte_codes(data)).spans(here, here + size), shared)
            out.append(_without(part, data, offsets, covered(starts, size)))
            base += len(data)
        return pa.concat_tables(out)

    sent = shards.groupBy("block").applyInArrow(anchors, exchange.MESSAGE)
    told = exchange.answers(sent, _compare_stretches)
    sent = shards.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(windows, exchange.MESSAGE)
    shared = exchange.answers(sent, exchange.held_elsewhere)
    return shards.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(cut, _RESULT)


def _without(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
    """The result rows of a slice, given which of its bytes go."""
    sizes = np.r_[0, np.cumsum(~gone)][offsets].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(sizes), pa.py_buffer(data[~gone])])
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    begins = np.flatnonzero(gone & (cuts[:-1] | ~np.r_[False, gone[:-1]][: len(gone)]))
    ends = np.flatnonzero(gone & (cuts[1:] | ~np.r_[gone[1:], False][: len(gone)])) + 1
    doc = np.searchsorted(offsets, begins, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begins - offsets[doc]), pa.array(ends - begins)], ["start", "length"])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets).astype(np.int32)), spans)
    return pa.table([part.column("doc_id"), pa.array(np.diff(offsets)), kept, lists.cast(_SPANS)], ["doc_id", "n_bytes", "kept", "spans"])
