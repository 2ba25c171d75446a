"""Document fingerprints: the word-shingle hashes below a fixed share of all hash values.

Because every document keeps the same range of hashes, the fingerprints of two texts can be
merged by union, and the share of a small text that a large one contains can be read from them
however unequal the two are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.exchange import MIN_BLOCKS, TEXT_PER_BLOCK, text_size
from cargosight.llm.textblocks import Rolling, Words, slices, text_bytes, window_starts

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 8
_RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def sketches(texts: pa.Array, words: int = SHINGLE_WORDS, scale: int = SCALE) -> list[np.ndarray]:
    """The sorted hashes kept of each text, as 32-bit numbers.

    A text with fewer words than a shingle counts as one shingle. The least hash is kept in any
    case, so that only a text without words has an empty sketch.
    """
    out: list[np.ndarray] = []
    for part in slices([pa.record_batch([texts], ["text"])]):
        found = Words(*text_bytes(part.column("text")))
        rolling, counts = Rolling(found.hashes()), found.counts()
        whole = np.flatnonzero(window_starts(found.first, words))
        hashes = rolling.spans(whole, whole + words)
        per_doc = np.maximum(counts - words + 1, 0)
        long, short = np.flatnonzero(per_doc), np.flatnonzero((counts > 0) & (counts < words))
        least = np.minimum.reduceat(hashes, (np.cumsum(per_doc) - per_doc)[long]) if len(long) else hashes
        keep = (hashes < np.uint64((1 << 64) // scale)) | (hashes == np.repeat(least, per_doc[long]))
        hashes = np.concatenate([hashes[keep], rolling.spans(found.first[short], found.first[short] + counts[short])])
        doc = np.concatenate([np.repeat(long, per_doc[long])[keep], short])
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        keep = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
        kept = (hashes[keep] >> np.uint64(32)).astype(np.uint32)
        out += np.split(kept, np.searchsorted(doc[keep], np.arange(1, len(part))))
    return out


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """Shared part of two sketches' hashes; 1 for two empty ones."""
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    shared = len(np.intersect1d(one, two))
    return shared / (len(one) + len(two) - shared)


def _in_range(sketch: np.ndarray, scale: int) -> np.ndarray:
    """The hashes that any text would keep; a least hash beyond them is kept by its own text alone."""
    return sketch[sketch <= np.uint32(((1 << 64) // scale - 1) >> 32)]


def merged(one: np.ndarray, two: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The sketch of the shingles of both texts together."""
    both = np.union1d(one, two)
    kept = _in_range(both, scale)
    return kept if len(kept) else both[:1]


def containment(part: np.ndarray, whole: np.ndarray, scale: int = SCALE) -> float | None:
    """The share of a text's shingles that another text, however much longer, holds too.

    None if the first sketch is too small to tell.
    """
    kept = _in_range(part, scale)
    if len(kept):
        return len(np.intersect1d(kept, whole)) / len(kept)
    return 1.0 if len(part) and np.isin(part, whole).all() else None


def _text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def half_replaced(text: str, by: str) -> str:
    """``text`` with its last half replaced by as many first characters of another, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + by[:half]


def fingerprint_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version whose last half comes from the next document.

    Takes ``doc_id`` (bigint) and ``text``. The next document is the one with the next smaller id,
    and after the smallest comes the largest; rows with one id follow each other by text, and rows
    without an id come last. A null text counts as empty. Each row gets both fingerprints and the
    likeness of its own to the edited text's and to the next document's.

    Rows are sorted across the cluster by ranges of ids. The first row of a range is also sent to
    the range before it, which needs it as the next document of its last row.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"))
    wanted = max(MIN_BLOCKS, -(-text_size(docs) // TEXT_PER_BLOCK))
    cuts = sorted({x for x in docs.approxQuantile("place", [k / wanted for k in range(1, wanted)], 0.1 / wanted)})
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="number", outputCol="range") if cuts else None

    def ranged(rows: DataFrame) -> DataFrame:
        if ranges is None:
            return rows.withColumn("range", F.lit(0))
        return ranges.transform(rows.withColumn("number", F.col("place").cast("double"))).withColumn("range", F.col("range").cast("int")).drop("number")

    # One number for each range that has rows, from the ids alone.
    firsts = sorted((r["range"], r["first"]) for r in ranged(docs.select("place")).groupBy("range").agg(F.max("place").alias("first")).collect())
    before = {first: above for (_, first), (above, _) in zip(firsts, [*firsts[1:], *firsts[:1]], strict=True)}
    also = ranged(docs).filter(F.col("place").isin(list(before)))
    to = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map(F.lit(0), F.lit(0))
    both = ranged(docs).withColumn("border", F.lit(False)).unionByName(also.withColumn("range", to[F.col("place")]).withColumn("border", F.lit(True)))

    def fingerprint(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("border", "ascending"), ("place", "descending"), ("text", "ascending")])
        count = len(rows) - sum(rows["border"].to_pylist())
        rows = rows.slice(0, count + 1)  # the first border row is the next document of the last row
        texts = rows["text"].combine_chunks()
        own, strings = sketches(texts), texts.to_pylist()
        edited = [half_replaced(a, b) for a, b in zip(strings[:-1], strings[1:], strict=True)]
        other = sketches(pa.array(edited, pa.string()))
        return pa.table([
            rows["doc_id"].slice(0, count), pa.array([len(x) for x in strings[:count]], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array([_text(x) for x in own[:count]], pa.string()), pa.array([_text(x) for x in other], pa.string()),
            pa.array([likeness(a, b) for a, b in zip(own, other, strict=False)], pa.float64()),
            pa.array([likeness(a, b) for a, b in zip(own[:-1], own[1:], strict=True)], pa.float64()),
        ], [x.split()[0] for x in _RESULT.split(", ")])

    return both.groupBy("range").applyInArrow(fingerprint, _RESULT)
