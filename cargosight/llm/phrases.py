"""Phrases whose words stand together more often than chance, counted exactly over a whole corpus.

Texts are cut by prefix-free parsing: a window of words whose hash is a trigger ends one chunk and
begins the next, so chunks overlap by that window, and text that occurs again is cut the same way.
Equal chunks become one entry of a dictionary with the number of times it is used. Phrases are then
counted inside distinct chunks only, weighted by that number; each belongs to the chunk that
it begins in before the overlap, so none is counted twice.

A phrase is frequent only if all its words, pairs and triples of words are. Bitmaps of fixed size say
which may be, so that few of the longer phrases have to be counted. A bitmap may let too many pass, never too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargosight.llm.textblocks import LOWER, Rolling, Words, gather, mix, slices, strings, text_bytes
from cargosight.session import scratch_path

#: Words in the longest phrase, and in the overlap of two chunks.
LONGEST = 5
OVERLAP = LONGEST - 1
#: One window of words in so many ends a chunk.
TRIGGER = 32
#: Words in the longest phrases that have a bitmap of the frequent ones.
SIEVED = 3
#: Bits in each bitmap: 4 MB.
SIEVE_BITS = 1 << 25
#: The part of a hash by which phrases are counted for a bitmap. Those that share it count together, so none is missed.
COUNTED_BITS = np.uint64((1 << 32) - 1)
#: Phrases that are summed up in Python before they go to Spark.
SUMMED = 1 << 22

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\x0b\x0c\r"]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[9, 32]] = True


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each first occurs, and the exact sum of its weights."""
    distinct, at, which = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, weights)
    return distinct, at, total


def _lang_codes(column: pa.Array) -> np.ndarray:
    """A hash per row of its language."""
    data, offsets = text_bytes(column)
    return Rolling(mix(data.astype(np.uint64) + np.uint64(1))).spans(offsets[:-1], offsets[1:])


_CHUNKS = pa.schema([("lang", pa.string()), ("chunk", pa.string()), ("own", pa.int64()), ("times", pa.int64())])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct chunks of each slice of documents. ``own`` words of a chunk come before its overlap."""
    for part in slices(batches):
        data, offsets = text_bytes(part.column("text"))
        data = LOWER[data]
        words = Words(data, offsets, _BETWEEN)
        if not len(words):
            continue
        pieces = np.concatenate([[0], np.cumsum(_ENDS_PIECE[data])])[words.starts]
        rolling = Rolling(words.hashes(data))
        begins = np.zeros(len(words), bool)
        windows = rolling.grams(OVERLAP)
        begins[: len(windows)] = windows % np.uint64(TRIGGER) == 0
        first, ends = words.first[:-1], words.first[1:]
        begins[first[first < ends]] = True
        start = np.flatnonzero(begins)
        doc = np.searchsorted(ends, start, "right")
        own = np.append(start[1:], len(words)) - start
        stop = np.minimum(start + own + OVERLAP, ends[doc])  # the last chunk of a document has no overlap
        # Chunks are equal if their words, the ends of pieces between these, and their languages are.
        breaks = Rolling(mix((np.diff(pieces, prepend=0) > 0).astype(np.uint64)))
        key = mix(rolling.spans(start, stop) ^ mix(breaks.spans(start + 1, stop) + own.astype(np.uint64))) ^ _lang_codes(part.column("lang"))[doc]
        _, at, times = _sums(key, np.ones(len(key), np.int64))
        text = gather(data, words.starts[start[at]], words.ends[stop[at] - 1] - words.starts[start[at]])
        yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(doc[at])), strings(*text), pa.array(own[at]), pa.array(times)], schema=_CHUNKS)


class _Phrases:
    """Where phrases of each length begin in a slice of the dictionary, and how often they are used."""

    def __init__(self, part: pa.RecordBatch):
        self.part = part
        self.data, offsets = text_bytes(part.column("chunk"))
        self.words = Words(self.data, offsets, _BETWEEN)
        n = len(self.words)
        self.row = np.repeat(np.arange(len(part)), self.words.counts())
        # Grows at the end of each piece and of each chunk.
        self.piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[self.data])])[self.words.starts] + self.row
        self.owned = np.arange(n) - self.words.first[self.row] < part.column("own").to_numpy()[self.row]
        self.times = part.column("times").to_numpy()
        self.rolling = Rolling(self.words.hashes())
        self.codes = _lang_codes(part.column("lang"))

    def keys(self, size: int) -> np.ndarray:
        """A hash of each run of ``size`` words with its language."""
        grams = self.rolling.grams(size)
        return mix(grams ^ self.codes[self.row[: len(grams)]])

    def whole(self, size: int) -> np.ndarray:
        """Which runs of ``size`` words lie in one piece."""
        n = max(len(self.piece) - size + 1, 0)
        return self.piece[:n] == self.piece[size - 1 :]

    def frequent(self, size: int, sieves: list[np.ndarray]) -> np.ndarray:
        """Which runs of ``size`` words may be frequent phrases, by the bitmaps for one word, two words and so on."""
        n = max(len(self.piece) - size + 1, 0)
        found = self.whole(size)
        if sieves:
            width = min(size, len(sieves))
            passed = _in_sieve(self.keys(width), sieves[width - 1])
            for i in range(size - width + 1):
                found &= passed[i : i + n]
        return found


def _in_sieve(keys: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    slot = (keys % np.uint64(SIEVE_BITS)).astype(np.int64)
    return (sieve[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


_COUNTS = pa.schema([("key", pa.int64()), ("times", pa.int64())])


def _count_keys(batches: Iterator[pa.RecordBatch], size: int, sieves: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each run of ``size`` words that passes ``sieves`` is used, by a part of its hash."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def summed() -> pa.RecordBatch:
        keys, _, times = _sums(*map(np.concatenate, zip(*held)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], schema=_COUNTS)

    for part in slices(batches, "chunk"):
        phrases = _Phrases(part)
        at = phrases.frequent(size, sieves)
        at = np.flatnonzero(at & phrases.owned[: len(at)])
        held.append((phrases.keys(size)[at] & COUNTED_BITS, phrases.times[phrases.row[at]]))
        if sum(len(keys) for keys, _ in held) > SUMMED:
            yield summed()
    if held:
        yield summed()


def _sieve(chunks: DataFrame, size: int, least: int, sieves: list[np.ndarray]) -> np.ndarray:
    """A bitmap with a bit for each run of ``size`` words that is used ``least`` times: 1,024 rows of 4 KB at most."""
    counts = chunks.mapInArrow(lambda batches: _count_keys(batches, size, sieves), "key bigint, times bigint")
    slot = F.pmod("key", F.lit(SIEVE_BITS)) + 1  # Spark's bitmaps count from 1
    rows = counts.groupBy("key").agg(F.sum("times").alias("times")).filter(F.col("times") >= least).groupBy(
        F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    sieve = np.zeros((SIEVE_BITS >> 15, 4096), np.uint8)
    for row in rows:
        sieve[row.bucket - 1] |= np.frombuffer(row.bits, np.uint8)
    return sieve.reshape(-1)


_USED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("times", pa.int64())])


def _spell(batches: Iterator[pa.RecordBatch], sieves: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The phrases that may be frequent, as text, with how often each slice of the dictionary uses them."""
    for part in slices(batches, "chunk"):
        phrases = _Phrases(part)
        for size in range(1, LONGEST + 1):
            at = phrases.frequent(size, sieves)
            at = np.flatnonzero(at & phrases.owned[: len(at)])
            if not len(at):
                continue
            _, first, times = _sums(phrases.keys(size)[at], phrases.times[phrases.row[at]])
            at = at[first]
            each = (at[:, None] + np.arange(size)).reshape(-1)
            lengths = phrases.words.ends[each] - phrases.words.starts[each]
            # One more byte per word makes room for the space after it.
            text, ends = gather(np.append(phrases.data, np.uint8(32)), phrases.words.starts[each], lengths + 1)
            text[ends[1:] - 1] = 32
            keep = np.ones(len(text), bool)
            keep[ends[size::size] - 1] = False
            ends = ends[::size] - np.arange(len(at) + 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(phrases.row[at])), strings(text[keep], ends), pa.array(times)], schema=_USED)


def count_phrases(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to five words that are used at least ``least`` times in a language.

    Returns ``lang``, ``phrase``, ``times``, and ``lang``, ``n``: all words of each language.
    See ``mine_phrases`` for what is a word and a phrase. Stores the dictionary and the counts once.
    """
    spark = docs.sparkSession
    dictionary, counted = scratch_path(spark, "chunks"), scratch_path(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    cut = texts.mapInArrow(_cut, "lang string, chunk string, own bigint, times bigint")
    cut.groupBy("lang", "chunk", "own").agg(F.sum("times").alias("times")).write.parquet(dictionary)
    chunks = spark.read.schema("lang string, chunk string, own bigint, times bigint").parquet(dictionary)
    sieves: list[np.ndarray] = []
    for size in range(1, SIEVED + 1):
        sieves = [*sieves, _sieve(chunks, size, least, sieves)]
    used = chunks.mapInArrow(lambda batches: _spell(batches, sieves), "lang string, phrase string, times bigint")
    used.groupBy("lang", "phrase").agg(F.sum("times").alias("times")).filter(F.col("times") >= least).write.parquet(counted)
    totals = chunks.groupBy("lang").agg(F.sum(F.col("own") * F.col("times")).alias("n"))
    return spark.read.schema("lang string, phrase string, times bigint").parquet(counted), totals


def _joined(words: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to five words in each language, by how much they hold together.

    Takes ``text`` and ``lang`` (null: ``und``); other columns are ignored. A-Z count as a-z. Texts
    are split into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and tabs; phrases
    lie in one piece. All occurrences count, those in repeated rows and overlapping ones too. A null or empty text has none.

    A phrase used ``a`` times scores ``floor(1000 * a * n / (l * r))`` where it is cut in two parts used
    ``l`` and ``r`` times, in a language of ``n`` words; its weakest cut counts, the earliest of equal ones.
    A phrase that is always part of one longer phrase is left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores rank by ``a``, then by the phrase's bytes.
    """
    phrases, totals = count_phrases(docs, least)
    words = F.split("phrase", " ")
    long = phrases.select("lang", "phrase", F.col("times").alias("a"), words.alias("words"), F.size(words).alias("size")).filter("size > 1")

    def parts(name: str, times: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))

    cuts = long.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined("words", 1, F.col("k")).alias("head"), _joined("words", F.col("k") + 1, F.col("size")).alias("tail"))
    # Decimals of 38 digits keep the products exact.
    score = F.expr("(cast(1000 as decimal(38,0)) * a * n) div (cast(l as decimal(38,0)) * r)")
    scored = cuts.join(parts("head", "l"), ["lang", "head"]).join(parts("tail", "r"), ["lang", "tail"]).join(totals, "lang").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    def inner(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _joined("words", start, size))

    within = long.filter("size > 2").select("lang", "a", F.explode(F.array_distinct(F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("size") - 1), inner)))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(within, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer") < F.col("a"), F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return kept.select("*", rank.cast("bigint").alias("rank")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
