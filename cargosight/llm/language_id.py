"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, learned once and then frozen. The cost of a byte is
its exact code length under the longest context that has seen it, plus an escape for every longer
one that has not; bytes that a longer context rules out leave their share to the others. A text
belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.textblocks import slices, text_bytes

#: Symbols that bytes are read as, and bytes of context.
SYMBOLS, DEPTH = 64, 2


def _symbols() -> np.ndarray:
    """Letters of either case, blanks, digits and signs are one symbol each; so are the last bytes
    of capital and small letters in the Latin, Greek and Cyrillic blocks."""
    out = np.full(256, 28, np.int32)  # signs
    out[:33] = 26
    out[48:58] = 27
    out[65:91] = out[97:123] = np.arange(26)
    out[128:192] = 29 + np.arange(64) % 32
    out[192:196], out[196:224], out[224:] = 61, 62, 63
    return out


_SYMBOLS = _symbols()


def _contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A number for each byte and the two before it; blanks precede a text."""
    now = _SYMBOLS[data]
    out = now.copy()
    for back in range(1, DEPTH + 1):
        before = np.full(len(now), 26, np.int32)
        before[back:] = now[:-back]
        for step in range(back):
            at = offsets[:-1] + step
            before[at[at < offsets[1:]]] = 26
        out += before * SYMBOLS**back
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Bits for each context and symbol (rows) in each language (columns).
    bits: np.ndarray


def _code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of each symbol after each context, for counts of context and symbol together."""
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(DEPTH + 1):
        seen = counts.reshape(-1, SYMBOLS**order, SYMBOLS).sum(axis=0).astype(np.float64)
        shorter = np.tile(chance, (len(seen) // len(chance), 1))
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        left = np.where(seen > 0, 0, shorter)
        room = left.sum(axis=1, keepdims=True)
        escape = np.divide(kinds, total + kinds, out=np.ones_like(total), where=total > 0)
        known = np.divide(seen, np.where(room > 0, total + kinds, total), out=np.zeros_like(seen), where=total > 0)
        chance = known + escape * np.divide(left, room, out=np.zeros_like(left), where=room > 0)
    return -np.log2(chance).ravel()


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Count contexts over all rows that have a ``lang`` and a ``text``.

    At most ``SYMBOLS ** 3`` counts per language come to the driver, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_numpy(zero_copy_only=False)
            for language in sorted(set(languages)):
                sums = np.zeros(SYMBOLS ** (DEPTH + 1), np.int64)
                for part in slices([batch.filter(pa.array(languages == language))]):
                    sums += np.bincount(_contexts(*text_bytes(part.column("text"))), minlength=len(sums))
                at = np.flatnonzero(sums)
                yield pa.record_batch([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(sums[at])], ["lang", "context", "times"])

    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sums = labelled.mapInArrow(count, "lang string, context int, times bigint").groupBy("lang", "context").agg(F.sum("times").alias("times")).toPandas()
    languages = sorted(sums["lang"].unique())
    table = np.zeros((SYMBOLS ** (DEPTH + 1), len(languages)), np.float32)
    for k, language in enumerate(languages):
        own = sums[sums["lang"] == language]
        counts = np.zeros(len(table), np.int64)
        counts[own["context"].to_numpy()] = own["times"].to_numpy()
        table[:, k] = _code_lengths(counts)
    return LanguageModel(languages, table)


def identify_languages(docs: DataFrame, model: LanguageModel, lengths: bool = False) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the language's probability, 0 to 1) to the rows of ``docs``.

    Reads ``text`` alone. A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model has learned no language. The columns of ``docs`` stay as they are; any named
    ``lang_pred`` or ``score`` are replaced.

    The score only compares the learned languages with each other. With ``lengths``, ``bits_per_byte``
    is added too: how long the language's code for the text is, null for ``und``.
    """
    added = ["lang_pred", "score", "bits_per_byte"][: 3 if lengths else 2]
    docs = docs.drop(*added)
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.bits))  # a table of fixed size per language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, bits = shared.value
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            names, scores, rates = ["und"] * len(part), np.zeros(len(part)), np.full(len(part), np.nan)
            letters = np.r_[0, np.cumsum(_SYMBOLS[data] < 26)][offsets]
            wide = np.r_[0, np.cumsum(data >= 128)][offsets]
            ascii_, other = np.diff(letters) > 0, np.diff(wide) > 0
            use = [k for k in range(len(part)) if languages and (ascii_[k] or other[k] and any(map(str.isalpha, part.column("text")[k].as_py())))]
            if use:
                filled = np.flatnonzero(np.diff(offsets))
                sums = np.zeros((len(part), len(languages)))
                sums[filled] = np.add.reduceat(np.take(bits, _contexts(data, offsets), axis=0), offsets[filled], axis=0)
                best = sums.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(sums.min(axis=1, keepdims=True) - sums, -1000)).sum(axis=1)
                for k in use:
                    names[k], scores[k] = languages[best[k]], chance[k]
                rates[use] = sums.min(axis=1)[use] / np.diff(offsets)[use]
            columns = [pa.array(names, pa.string()), pa.array(scores), pa.array(rates, from_pandas=True)]
            yield pa.record_batch([*part.columns, *columns[: len(added)]], [*part.schema.names, *added])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(identify, f"{columns}, lang_pred string, score double" + (", bits_per_byte double" if lengths else ""))


def longest_codes(docs: DataFrame) -> dict[str, float]:
    """For each ``lang``, the most bits per byte that any text with this label takes.

    Each half of the texts is coded by what the other half teaches, as a text that was learned from has
    a shorter code than a new one in the same language. Copies of a text are in the same half.
    """
    docs = docs.select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("half")).filter("lang is not null and text is not null")
    halves = [docs.filter(F.col("half") == k) for k in range(2)]
    models = [learn_languages(half) for half in halves]
    coded = [identify_languages(half, model if model.languages else own, lengths=True) for half, model, own in zip(halves, models[::-1], models, strict=True)]
    longest = coded[0].unionByName(coded[1]).groupBy("lang").agg(F.max("bits_per_byte").alias("bits")).filter("bits is not null")
    return {row["lang"]: row["bits"] for row in longest.collect()}  # a row per language


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in none of the languages that its ``lang`` names; a missing ``lang`` is filled in.

    A text stays if its code is no longer, per byte, than that of some text labelled with its language.
    Null texts and those without a letter are in no language. If no row has a label there is nothing
    to judge by, and all rows stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model, lengths=True).withColumn("lang", F.coalesce("lang", "lang_pred"))
    most = F.lit(None).cast("double")
    for language, bits in longest_codes(docs).items():
        most = F.when(F.col("lang") == language, bits).otherwise(most)
    return found.filter((F.col("lang_pred") != "und") & (F.col("bits_per_byte") <= F.coalesce(most, F.lit(float("inf"))))).select(docs.columns)
