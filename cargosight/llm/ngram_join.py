"""Similarity join of documents by the Jaccard similarity of their word n-grams.

Candidates come from MinHash with fixed bands. Each band is a sequence of minimum hashes, and documents
that agree in a whole band are candidates. The length of the bands depends on the similarity alone: it
is the longest at which a pair just that similar shares a band with the target probability, so a few
such pairs are missed. Candidates are then compared exactly, on all their n-grams.

Documents with the same n-grams form one class, and only classes are compared. Classes that candidates
connect are dealt into chunks of bounded size, and each pair of chunks is one piece of work: no task
holds more than two chunks, and no pair of documents becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargosight.llm.textblocks import Rolling, Words, mix, slices, text_bytes, window_starts
from cargosight.operators.groups import connected
from cargosight.session import ensure_checkpoint_dir

NGRAM_WORDS = 5
TREES, DEPTH, RECALL = 16, 8, 0.99
#: Classes in one chunk, about, and columns of the table of shared n-grams that are held at once.
CHUNK, COLUMNS = 256, 4096
_NO_ID = -(1 << 63)


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix that finds pairs of this similarity with the target probability."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def ngrams(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and where each text's begin.

    A text with fewer words is one n-gram; a text without words has none.
    """
    words = Words(*text_bytes(part.column("text")))
    rolling, counts = Rolling(words.hashes()), words.counts()
    whole = np.flatnonzero(window_starts(words.first, NGRAM_WORDS))
    short = np.flatnonzero((counts > 0) & (counts < NGRAM_WORDS))
    hashes = np.concatenate([rolling.spans(whole, whole + NGRAM_WORDS), rolling.spans(words.first[short], words.first[short] + counts[short])])
    doc = np.concatenate([np.repeat(np.arange(len(part)), np.maximum(counts - NGRAM_WORDS + 1, 0)), short])
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])][: len(doc)]
    return hashes[new], np.searchsorted(doc[new], np.arange(len(part) + 1))


def _classes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set of n-grams."""
    sums = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
    return mix(sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _prefixes(hashes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """A number for each tree's prefix, by text (rows) and tree (columns)."""
    random = np.random.default_rng(depth)
    out = np.zeros((len(starts), TREES), np.uint64) + np.arange(TREES, dtype=np.uint64)
    for tree in range(TREES):
        for odd, shift in random.integers(0, 1 << 63, (depth, 2), dtype=np.uint64):
            least = np.minimum.reduceat((hashes ^ shift) * (odd * np.uint64(2) + np.uint64(1)), starts)
            out[:, tree] = mix(out[:, tree] * np.uint64(31) ^ least)
    return out


def _signatures(docs: DataFrame, depth: int) -> DataFrame:
    """The class and the forest's prefixes of each document; null for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, first = ngrams(part)
            has = np.diff(first) > 0
            prefixes = _prefixes(hashes, first[:-1][has], depth).view(np.int64) if has.any() else np.zeros((0, TREES), np.int64)
            rows = np.r_[0, np.cumsum(has)] * TREES
            yield pa.record_batch([
                part.column("place"), part.column("row"), pa.array(_classes(hashes, first), mask=~has),
                pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(prefixes.ravel())),
            ], ["place", "row", "class", "prefixes"])

    return docs.mapInArrow(sign, "place bigint, row bigint, class bigint, prefixes array<bigint>")


def _with_ngrams(docs: DataFrame) -> DataFrame:
    """The n-grams of each text, once for each class in a partition: equal rows are read together."""
    rest = [f for f in docs.schema if f.name != "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part in slices(batches):
            hashes, first = ngrams(part)
            sets = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(hashes)])
            own = part.column("class").to_pylist()
            new = {name: k for k, name in enumerate(own) if name not in seen}
            seen.update(new)
            right = pa.array([new.get(name) == k for k, name in enumerate(own)], pa.bool_())
            yield pa.record_batch([*(part.column(f.name) for f in rest), sets], [*(f.name for f in rest), "ngrams"]).filter(right)

    return docs.mapInArrow(read, "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rest) + "ngrams binary")


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two sets share."""
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(hashes, return_inverse=True, return_counts=True)
    common = times > 1  # n-grams of one set alone are shared by none
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), COLUMNS):
        own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        table = np.zeros((len(sets), COLUMNS), np.float32)
        table[owner[own], column[own] - start] = 1
        out += table @ table.T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each set, the first one that links connect it with."""
    root, before = np.arange(len(linked)), None
    reach = linked | np.eye(len(linked), dtype=bool)
    while before is None or (root != before).any():
        before = root
        root = np.where(reach, root, len(linked)).min(axis=1)
        root = root[root]
    return root


def _compare(rows: pa.Table, similarity: float) -> dict[str, list]:
    """Links within one chunk or between two: each class's number of linked documents, and whom it is grouped with."""
    _, one = np.unique(rows["class"].to_numpy(), return_index=True)  # repeated rows give a class twice
    rows = rows.take(pa.array(one))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["ngrams"]]
    chunk, size = rows["chunk"].to_numpy(), np.array([len(x) for x in sets])
    shared = _shared(sets)
    linked = shared >= similarity * (size[:, None] + size - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if rows["left"][0] != rows["right"][0]:
        linked &= chunk[:, None] != chunk
    names = rows["class"].to_numpy()
    return {"class": names, "linked": (linked @ rows["copies"].to_numpy()).astype(np.int64), "root": names[_roots(linked)]}


def join_similar(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Link documents whose word 5-grams have at least this Jaccard similarity.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``; ``class_id``, the least id with the same n-grams; ``n_links``, how many other rows it is
    linked with, copies included; and ``group_id``, the least id that links connect it with. Texts
    without words, null ones too, are linked with none and are their own class. Rows without an id can
    be linked; a class or group of such rows alone has a null id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Rows are found again by id and text together, as an id can be missing or repeated.
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("place"), F.xxhash64("doc_id", "text").alias("row"), "text")
    signed = _signatures(docs, prefix_length(similarity)).checkpoint()
    # Ids that are set come before missing ones.
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min(F.struct((F.col("place") == _NO_ID).alias("unnamed"), "place", "row")).alias("first"), F.count("*").alias("copies")).select(
        "class", "first.place", "first.row", "copies")
    leaves = signed.filter("class is not null").select("class", F.explode("prefixes").alias("prefix")).distinct()
    least = leaves.groupBy("prefix").agg(F.min("class").alias("b"), F.count("*").alias("n")).filter("n > 1")
    near = connected(leaves.join(least, "prefix").filter("class != b").select(F.col("class").alias("a"), "b").distinct())

    chunks = near.groupBy("label").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    asked = near.join(chunks, "label").join(classes, F.col("node") == F.col("class")).select(
        "class", "row", "copies", "label", "chunks", F.pmod(F.xxhash64("class"), "chunks").cast("int").alias("chunk"))
    dealt = _with_ngrams(docs.select("row", "text").join(asked, "row")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "class", "copies", "chunk", "ngrams", "label", F.least("chunk", "other").alias("left"), F.greatest("chunk", "other").alias("right"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, 1)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("left", "ascending"), ("right", "ascending")])
        keys = np.stack([rows[name].to_numpy() for name in ("label", "left", "right")])
        cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        return pa.concat_tables([pa.table(_compare(rows.slice(a, b - a), similarity)) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])

    compared = dealt.withColumn("task", F.pmod(F.xxhash64("label", "left", "right"), F.lit(tasks))).groupBy("task").applyInArrow(
        compare, "class bigint, linked bigint, root bigint").checkpoint()
    groups = connected(compared.filter("class != root").select(F.col("class").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("class").agg(F.sum("linked").alias("linked"))
    known = classes.join(links, "class", "left").join(groups, F.col("class") == F.col("node"), "left").withColumn("label", F.coalesce("label", "class"))
    real = F.when(F.col("place") != _NO_ID, F.col("place"))
    least = known.groupBy("label").agg(F.min(real).alias("group_id"))
    known = known.join(least, "label").select("class", real.alias("class_id"), "group_id", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    own = F.when(F.col("place") != _NO_ID, F.col("place")).alias("doc_id")
    linked = signed.filter("class is not null").select(own, "class").join(known, "class").select("doc_id", "class_id", "n_links", "group_id")
    return linked.unionByName(signed.filter("class is null").select(own, own.alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), own.alias("group_id")))


def keep_one_of_similar(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document, that of the least id, of each group of similar ones.

    Rows without an id get one for this from their text, from 2**62 up, so that those with an id come
    first. Of rows that are equal in id and text, one stays.
    """
    named = docs.withColumn("row id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)))
    kept = join_similar(named.select(F.col("row id").alias("doc_id"), "text"), similarity).filter("doc_id = group_id").select(F.col("doc_id").alias("row id")).distinct()
    return named.join(kept, "row id", "left_semi").dropDuplicates(["row id", "text"]).select(docs.columns)
