"""Pack tokenised documents into sequences of a fixed length, with as little left free as possible.

Each task tokenises its documents and places them as they come, by online best fit: a piece goes into
the open sequence with the least room that still takes it. A fixed number of sequences is open at a
time, filed in a bitset by their free room, and the fullest closes first. What the tasks
leave half full is then packed once more, whole sequences at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargosight.llm.exchange import among
from cargosight.llm.textblocks import LOWER, Rolling, Words, byte_codes, gather, slices, strings, text_bytes
from cargosight.session import scratch_path

#: Sequences that one task keeps open; each takes a few dozen bytes.
OPEN_SEQUENCES = 4096
#: Distinct words whose ids a worker remembers, and new ones tokenised together.
KNOWN_WORDS, TOGETHER = 1 << 21, 1 << 8
#: Half-full sequences that are packed together by one task.
LEFT_PER_GROUP = 1 << 16

_SIGN, _ALNUM = np.zeros((2, 256), bool)
_SIGN[[*b".,;:!?"]] = True
_ALNUM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = True

_PLACED = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"


class OpenSequences:
    """The open sequences of one packer. ``place`` returns a sequence and the offset in it."""

    def __init__(self, size: int, most: int, first: int = 0):
        self.size, self.most, self.next = size, most, first
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set if an open sequence has r ids of room
        self.open = 0

    def _take(self, room: int) -> int:
        filed = self.by_room[room]
        sequence = filed.pop()
        if not filed:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.size, self.next
            self.next += 1
        left = room - length
        if left:
            if self.open == self.most:  # close the fullest
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room.setdefault(left, []).append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.size - room


class WordIds:
    """Token ids of whole texts, looked up word by word.

    Right for tokenizers that ignore case, drop white space and split letters from signs: a text's ids are
    then those of its words in a row, and each distinct word is tokenised once. New words of letters alone
    are tokenised many at a time.
    """

    def __init__(self, tokenizer: Tokenizer, last: int):
        self.tokenizer, self.last = tokenizer, last
        self.special = [t.content.lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Id 0 of the pool ends a text. Words are sorted by hash, each with its place in the pool.
        self.pool, self.keys = np.array([self.last], np.uint32), np.zeros(0, np.uint64)
        self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _ids(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all words in a row, and how many each has."""
        if len(texts) > 1:
            found = self.tokenizer.encode("\n".join(texts), add_special_tokens=False)
            lengths = np.bincount(np.array(found.word_ids, np.int64)).tolist()
            if len(lengths) == len(texts):
                return found.ids, lengths
        found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        return [i for ids in found for i in ids], list(map(len, found))

    def _words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of the texts, the start and end of each word, and the first word of each text."""
        data, offsets = text_bytes(column)
        lower = LOWER[data]
        if not any(lower.tobytes().find(token) >= 0 for token in self.special):
            data = lower
        words = Words(data, offsets)
        # A sign after a letter or digit is a word of its own.
        cut = words.ends[words.ends - words.starts > 1] - 1
        cut = cut[_SIGN[data[cut]] & _ALNUM[data[cut - 1]]]
        starts, ends = (np.sort(np.concatenate([x, cut]), kind="stable") for x in (words.starts, words.ends))
        return data, starts, ends, np.searchsorted(starts, offsets)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        plain = np.fromiter(map(str.isalpha, texts), bool, len(texts))
        order = np.argsort(~plain, kind="stable")  # words of letters first
        keys, texts, n = keys[order], [texts[i] for i in order.tolist()], int(plain.sum())
        parts = [texts[i : min(i + TOGETHER, n)] for i in range(0, n, TOGETHER)] + [[t] for t in texts[n:]]
        ids, lengths = (np.fromiter(chain.from_iterable(x), np.uint32) for x in zip(*map(self._ids, parts)))
        lengths = lengths.astype(np.int32)
        starts = (len(self.pool) + np.cumsum(lengths) - lengths).astype(np.int32)
        self.pool = np.concatenate([self.pool, ids])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys, self.starts, self.lengths = (np.insert(old, at, new[order]) for old, new in (
            (self.keys, keys), (self.starts, starts), (self.lengths, lengths)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with its end, and the n + 1 offsets of the texts."""
        data, first, ends, texts = self._words(column)
        distinct, at, which = np.unique(Rolling(byte_codes(data)).spans(first, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > KNOWN_WORDS:
            self._forget()
        new = ~among(distinct, self.keys)
        if new.any():
            places = at[new]
            self._learn(distinct[new], strings(*gather(data, first[places], ends[places] - first[places])).to_pylist())
        slots = np.searchsorted(self.keys, distinct)
        starts = np.insert(self.starts[slots][which], texts[1:], 0)
        lengths = np.insert(self.lengths[slots][which], texts[1:], 1)
        ids, ends = gather(self.pool, starts, lengths)
        return ids, ends[np.concatenate([[0], texts[1:] + np.arange(1, len(column) + 1)])]


def _place_texts(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, last: int, most: int) -> Iterator[pa.RecordBatch]:
    words = WordIds(Tokenizer.from_str(tokenizer), last)
    sequences = OpenSequences(size, most, TaskContext.get().partitionId() << 32)
    for part in slices(batches):
        ids, ends = words.encode(part.column("text"))
        pieces = -(-np.diff(ends) // size)
        doc = np.repeat(np.arange(len(part)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = number * size
        length = np.minimum(np.diff(ends)[doc] - start, size)
        placed = np.array([sequences.place(n) for n in length.tolist()], np.int64).reshape(-1, 2)
        # Pieces follow each other without a gap, so the ids serve as they are.
        offsets = np.concatenate([[0], np.cumsum(length)]) * 4
        values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
        columns = [part.column("doc_id").take(pa.array(doc)), number.astype(np.int32), start, length, values.cast(pa.binary()), placed[:, 0], placed[:, 1]]
        yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], schema=_PLACED)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, last: int = 1, most: int = OPEN_SEQUENCES) -> DataFrame:
    """Place every document in a sequence of at most ``size`` token ids.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. ``tokenizer`` is the JSON
    text of a ``tokenizers`` model as ``WordIds`` wants it. A document is its ids and then ``last``,
    so a null or empty text is ``last`` alone. Documents longer than ``size`` are cut into pieces of
    ``size``, of which the last may be shorter; no other is cut.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids before it in its
    document), ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and
    ``offset`` in the sequence; a sequence has no gaps. Rows that share an id, or have none, are
    packed like all others. Runs the tokenising when called and stores the pieces once.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packed")
    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _place_texts(batches, tokenizer, size, last, most), PLACED).write.parquet(path)
    placed = spark.read.schema(PLACED).parquet(path)

    # Best fit leaves at most one sequence per task under half full, and few with much room.
    filled = placed.groupBy("sequence_id").agg(F.sum("length").alias("filled")).filter(F.col("filled") <= size - size // 16)
    n_left = filled.count()
    groups = max(1, -(-n_left // LEFT_PER_GROUP))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["filled", "sequence_id"], ascending=False)
        sequences = OpenSequences(size, len(rows))
        placed = [sequences.place(n) for n in rows["filled"].tolist()]
        ids = rows["sequence_id"].to_numpy()
        first: dict[int, int] = {}  # a merged sequence keeps the name of its first part
        into = [first.setdefault(s, int(i)) for (s, _), i in zip(placed, ids)]
        return pd.DataFrame({"sequence_id": ids, "into": into, "base": [offset for _, offset in placed]})

    moved = filled.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups))).applyInPandas(
        merge, "sequence_id bigint, into bigint, base bigint")
    if groups == 1:  # at most LEFT_PER_GROUP short rows
        moved = F.broadcast(moved)
    return placed.join(moved, "sequence_id", "left").select(
        "doc_id", "piece", "start", "length", "ids", F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset"))
