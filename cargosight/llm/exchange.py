"""Blocks of documents that learn which of their hashes other blocks hold too.

Documents are dealt into blocks of bounded size. A block sends its distinct hashes, sorted,
to buckets that each own a range of hash values; a bucket answers every block with the
hashes that matter to it. A hash that a third of all documents share reaches its bucket
once per block, not once per document, so no bucket grows with a hot passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one block of documents, and behind one bucket of hashes.
TEXT_PER_BLOCK = 8 << 20
TEXT_PER_BUCKET = 64 << 20
#: Few, large blocks would leave a small cluster idle on small tables.
MIN_BLOCKS = 32

#: ``note`` is what a block tells itself: it comes back as it was sent.
MESSAGE = "bucket int, block int, keys binary, owners binary, note binary"
ANSWER = "block int, keys binary, note binary"
_MESSAGE = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("keys", "owners", "note"))]).insert(1, pa.field("block", pa.int32()))
_ANSWER = pa.schema([("block", pa.int32()), ("keys", pa.binary()), ("note", pa.binary())])


def text_size(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0


def in_blocks(docs: DataFrame, size: int, per_block: int = TEXT_PER_BLOCK) -> DataFrame:
    """``doc_id`` and ``text`` with the ``block`` of each row; repeated ids spread by text."""
    blocks = max(MIN_BLOCKS, -(-size // per_block))
    return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))


def bucket_count(size: int) -> int:
    return max(MIN_BLOCKS, -(-size // TEXT_PER_BUCKET))


def messages(block: int, keys: np.ndarray, owners: np.ndarray | None, buckets: int, note: bytes | None = None) -> pa.Table:
    """One row per bucket that owns some of the sorted ``keys``; ``owners`` holds a number per key."""
    edges = np.array([b * (1 << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    cuts = [*np.searchsorted(keys, edges).tolist(), len(keys)]
    rows = [(b, cuts[b], cuts[b + 1]) for b in range(buckets) if cuts[b] < cuts[b + 1]]
    out = [(b, block, keys[i:j].tobytes(), None if owners is None else owners[i:j].tobytes(), None) for b, i, j in rows]
    if note:
        out.append((block % buckets, block, None, None, note))
    return pa.Table.from_pylist([dict(zip(_MESSAGE.names, x, strict=True)) for x in out], _MESSAGE)


def numbers(column: pa.ChunkedArray, kind=np.uint64) -> list[np.ndarray]:
    """The arrays behind a column of bytes."""
    return [np.frombuffer(x.as_buffer(), kind) if x.is_valid else np.zeros(0, kind) for x in column]


def answers(sent: DataFrame, choose: Callable[[list, list], Iterator[np.ndarray]]) -> DataFrame:
    """What each block gets back. ``choose`` takes the keys and owners of all blocks in a bucket
    and yields, in their order, the keys to return."""

    def merge(rows: pa.Table) -> pa.Table:
        notes = rows.filter(pc.is_valid(rows["note"])).select(_ANSWER.names)
        rows = rows.filter(pc.is_valid(rows["keys"]))
        if not len(rows):
            return notes
        picked = choose(numbers(rows["keys"]), numbers(rows["owners"], np.int64))
        found = [{"block": block.as_py(), "keys": keys.tobytes()} for block, keys in zip(rows["block"], picked, strict=True) if len(keys)]
        return pa.concat_tables([notes, pa.Table.from_pylist(found, _ANSWER)])

    return sent.groupBy("bucket").applyInArrow(merge, ANSWER)


def held_elsewhere(keys: list[np.ndarray], _owners: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Keys that at least two blocks hold."""
    found = np.sort(np.concatenate(keys))
    shared = np.unique(found[1:][found[1:] == found[:-1]])
    for own in keys:
        yield own[among(own, shared)]


def held_earlier(keys: list[np.ndarray], owners: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Keys that another block holds with a smaller owner."""
    found, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((owner, found))
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    found, owner = found[first], owner[first]
    for own, mine in zip(keys, owners, strict=True):
        yield own[owner[np.searchsorted(found, own)] < mine]


def among(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``keys``, by binary search."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool)
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values


def received(rows: pa.Table) -> np.ndarray:
    """All keys that a block got back, sorted."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *numbers(rows["keys"])]))
