"""Toxicity scores: gradient-boosted trees over a few dense features of a text, calibrated.

The features are densities: how many words belong to the lexicon, how heavily, and how close to
a second-person word, plus the shares of capitals, exclamation marks and disguised words. The
lexicon is learned from the labels. Its entries are words and word beginnings, so that inflected
forms count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.exchange import among
from cargosight.llm.textblocks import Rolling, Words, byte_codes, slices, text_bytes

#: About so many labelled documents are learned from, picked by a hash of their id.
SAMPLE_DOCS = 20_000
#: Entries of the lexicon at most; the most telling ones are kept.
LEXICON_SIZE = 5_000
#: Bytes of word beginnings that can be entries, besides whole words.
BEGINNINGS = (4, 5, 6)
#: An entry occurs in so many toxic documents, and is so many times as common there as elsewhere.
LEAST_DOCS, LEAST_RATIO = 5, 15

FEATURES = ("lexicon", "weight", "kinds", "near_you", "capitals", "shouts", "disguised")

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous votre vos ti tus usted ustedes vosotros".split()
_NEAR_WORDS = 4


def _hashes(words: list[str]) -> np.ndarray:
    found = Words(*text_bytes(pa.array([" ".join(words)])))
    return np.sort(found.hashes())


@dataclass(frozen=True)
class ToxicityModel:
    #: Hashes of the lexicon's entries, sorted, and the weight of each.
    entries: np.ndarray
    weights: np.ndarray
    #: Null if the labels held one class only; then ``share`` is the score of every text.
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _entries(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray]]:
    """Words made of letters and, for each, the hashes it could have in the lexicon; 0 if it is too short."""
    words = Words(_LOWER[data], offsets, ~_LETTERS)
    rolling = Rolling(byte_codes(words.data))
    length = words.ends - words.starts
    made = [rolling.spans(words.starts, words.ends)]
    for size in BEGINNINGS:
        begun = rolling.spans(words.starts, np.minimum(words.starts + size, words.ends)) ^ np.uint64(size)
        made.append(np.where(length > size, begun, np.uint64(0)))
    return words, made


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each entry occurs."""
    for part in slices(batches):
        words, made = _entries(*text_bytes(part.column("text")))
        doc = np.tile(np.repeat(np.arange(len(part)), words.counts()), len(made))
        made = np.concatenate(made)
        order = np.lexsort((doc, made))
        made, doc = made[order], doc[order]
        once = np.r_[True, (made[1:] != made[:-1]) | (doc[1:] != doc[:-1])][: len(made)] & (made != 0)
        made, toxic = made[once], part.column("toxic").to_numpy(zero_copy_only=False)[doc[once]] == 1
        first = np.flatnonzero(np.r_[True, made[1:] != made[:-1]][: len(made)])
        if len(first):
            yield pa.record_batch([
                pa.array(made[first].view(np.int64)), pa.array(np.add.reduceat(toxic.astype(np.int64), first)),
                pa.array(np.add.reduceat((~toxic).astype(np.int64), first)),
            ], ["entry", "toxic", "other"])


def _features(docs: DataFrame, entries: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``docs`` with a column per feature instead of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast((entries, weights, _hashes(_SECOND_PERSON)))  # of bounded size
    rest = [f for f in docs.schema if f.name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, weights, you = shared.value
        for part in slices(batches):
            data, offsets = text_bytes(part.column("text"))
            words, made = _entries(data, offsets)
            weight = np.zeros(len(words))
            for own in made:
                hit = np.flatnonzero(among(own, entries))
                weight[hit] = np.maximum(weight[hit], weights[np.searchsorted(entries, own[hit])])
            hits, doc = np.flatnonzero(weight), np.repeat(np.arange(len(part)), words.counts())
            near = np.zeros(len(words) + 2 * _NEAR_WORDS, np.int32)
            for at in np.flatnonzero(among(made[0], you)):
                near[at : at + 2 * _NEAR_WORDS + 1] = doc[at] + 1
            near = near[_NEAR_WORDS:][hits] == doc[hits] + 1
            kinds = np.unique(np.stack([doc[hits].astype(np.uint64), made[0][hits]]), axis=1)[0].astype(np.int64)
            per = lambda at, values=None: np.bincount(at, values, len(part))
            many, size = np.maximum(words.counts(), 1), np.maximum(np.diff(offsets), 1)
            share = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][offsets])
            letters = _LETTERS[data]
            inner = np.zeros(len(data), bool)  # a sign or digit between two letters, as in l0ser
            inner[1:-1] = letters[:-2] & ~letters[1:-1] & letters[2:] & (data[1:-1] > 32) & (data[1:-1] != 39) & (data[1:-1] != 45)
            yield pa.record_batch([
                *(part.column(f.name) for f in rest), *map(pa.array, (
                    per(doc[hits]) / many, per(doc[hits], weight[hits]) / many, per(kinds).astype(float), per(doc[hits][near]) / many,
                    share((data >= 65) & (data < 91)) / size, share(data == 33) / size, share(inner) / many,
                ))], [*(f.name for f in rest), *FEATURES])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest)
    return docs.mapInArrow(measure, kept + ", ".join(f"{name} double" for name in FEATURES))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose ``doc_id`` has a ``toxic`` mark (0 or 1) in ``labels``.

    About ``SAMPLE_DOCS`` of them are used. Half give the lexicon and the other half the trees and the
    calibration, so that the trees see the lexicon as it does on unknown texts. Of several marks for
    one id the highest counts; rows without an id, a text or a mark are left out.
    """
    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    picked = known.withColumn("place", place * max(known.count() / SAMPLE_DOCS, 1)).filter("place < 1")
    texts = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id").drop("doc_id")

    counts = texts.filter("place < 0.5").select("text", "toxic").mapInArrow(_count_entries, "entry bigint, toxic bigint, other bigint")
    sums = counts.groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    classes = {r["toxic"]: r["count"] for r in texts.filter("place < 0.5").groupBy("toxic").count().collect()}
    ratio = (F.col("toxic") + 0.5) / (F.col("other") + 0.5) * F.lit((classes.get(0, 0) + 1) / (classes.get(1, 0) + 1))
    best = sums.filter(F.col("toxic") >= LEAST_DOCS).withColumn("ratio", ratio).filter(F.col("ratio") >= LEAST_RATIO)
    lexicon = best.orderBy(F.desc("ratio"), "entry").limit(LEXICON_SIZE).toPandas()
    entries = lexicon["entry"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(entries)
    entries, weights = entries[order], np.log(lexicon["ratio"].to_numpy(np.float64))[order]

    measured = _vectors(_features(texts.filter("place >= 0.5"), entries, weights)).select("place", "toxic", "features").coalesce(4).cache()
    classes = {r["toxic"]: r["count"] for r in measured.groupBy("toxic").count().collect()}
    trees = calibration = None
    if len(classes) > 1:
        trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=12, stepSize=0.3, seed=1).fit(measured)
        calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(_raw(measured, trees))
    measured.unpersist()
    return ToxicityModel(entries, weights, trees, calibration, classes.get(1, 0) / max(sum(classes.values()), 1))


def _vectors(docs: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(docs)


def _raw(docs: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(docs).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without ``text`` and with ``score``, the chance from 0 to 1 that a text is toxic.

    Only ``text`` is read. A null text scores as an empty one does. Columns of ``docs`` named like a
    feature or like the result are replaced.
    """
    docs = docs.drop(*FEATURES, "features", "score", "raw", "rawPrediction", "probability", "prediction")
    kept = [c for c in docs.columns if c != "text"]
    if model.trees is None:
        return docs.select(*kept, F.lit(model.share).alias("score"))
    scored = _raw(_vectors(_features(docs, model.entries, model.weights)), model.trees)
    return model.calibration.transform(scored).select(*kept, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("score"))
