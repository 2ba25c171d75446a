"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

The vectors are stored in blocks along a Hilbert curve, so that a block holds near neighbours, each with
the least and the greatest value in every dimension. Interval arithmetic on these
bounds the scores that an anchor can have in a block. Only blocks that can hold a score in one of
its windows are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargosight.session import scratch_path

#: Vectors in a block; blocks of one range of the curve are read by one task.
BLOCK_ROWS = 1024
RANGE_BYTES = 32 << 20
LEAST_RANGES = 32
#: Bytes of anchors' vectors that meet a range of blocks at once.
QUERY_BYTES = 8 << 20
#: Blocks whose bounds are compared with a part of the anchors at once.
ZONES = 1024
#: The curve runs through this many dimensions, the widest ones, in cells of 4 bits.
CURVE_DIMENSIONS, CURVE_BITS = 16, 4

_ANY = 1 << 62


def scaled(values: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole numbers, ``floor(scale * x)``, kept as doubles."""
    return np.floor(values.astype(np.float64) * scale)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each row of cell numbers on the Hilbert curve; rows times ``bits`` must fit 64 bits.

    From the top bit down, each dimension whose bit is set turns the lower bits of the first dimension
    over, and each whose bit is not set trades them with it. What is left is a Gray code of the position.
    """
    x = [column.astype(np.uint64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        low = np.uint64((1 << bit) - 1)
        for i, column in enumerate(x):
            up = column >> np.uint64(bit) & np.uint64(1) == 1
            trade = np.where(up, np.uint64(0), (x[0] ^ column) & low)
            x[0] = x[0] ^ np.where(up, low, trade)
            if i:
                x[i] = column ^ trade
    key = np.zeros(len(cells), np.uint64)
    parity = np.zeros(len(cells), np.uint64)
    for bit in range(bits - 1, -1, -1):
        for column in x:
            parity ^= column >> np.uint64(bit) & np.uint64(1)
            key = key << np.uint64(1) | parity
    return key


@dataclass
class _Shape:
    """What the blocks are built by: the vectors' length, and the widest dimensions with their mean and spread."""
    size: int
    widest: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors[:, self.widest] - self.mean) / self.spread * (1 << CURVE_BITS - 2) + (1 << CURVE_BITS - 1)
        return hilbert_keys(np.clip(np.floor(cells), 0, (1 << CURVE_BITS) - 1), CURVE_BITS)


def _vectors(batch: pa.RecordBatch, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """The rows whose vector has ``size`` finite components, and these."""
    column = batch.column("embedding")
    batch = batch.filter(pa.array((column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)))
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), size)
    finite = np.isfinite(values).all(axis=1)
    return batch.filter(pa.array(finite)), values[finite]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size in set(batch.column("embedding").value_lengths().drop_null().to_pylist()) - {0}:
            _, values = _vectors(batch, size)
            yield pa.RecordBatch.from_pandas(pd.DataFrame({
                "size": np.int32(size), "dimension": np.arange(size, dtype=np.int32), "n": len(values),
                "total": values.sum(axis=0), "squares": (values * values).sum(axis=0)}), preserve_index=False)


def _shape(rows: DataFrame) -> _Shape | None:
    """The length that most vectors have, and how they spread: one row per dimension."""
    sums = rows.select("embedding").mapInArrow(_sums, "size int, dimension int, n bigint, total double, squares double")
    sums = sums.groupBy("size", "dimension").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")]).filter("n > 0")
    most = sums.filter("dimension = 0").orderBy(F.desc("n"), "size").first()
    if most is None:
        return None
    found = sums.filter(F.col("size") == most["size"]).orderBy("dimension").toPandas()
    mean = (found["total"] / found["n"]).to_numpy()
    spread = np.sqrt(np.maximum((found["squares"] / found["n"]).to_numpy() - mean * mean, 0))
    widest = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
    return _Shape(int(most["size"]), widest, mean[widest], np.where(spread[widest] > 0, spread[widest], 1))


BLOCKS = ("range int, block bigint, n int, ids binary, labels binary, anchors binary, vectors binary, "
          "low binary, high binary")


def _as_blocks(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pd.DataFrame]:
    """Rows in curve order as blocks, with the bounds of each."""
    place = TaskContext.get().partitionId()
    block = place << 32
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            rows, values = _vectors(batch.slice(at, BLOCK_ROWS), size)
            values = scaled(values, scale)
            numbers = [rows.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label", "anchor")]
            packed = [*(n.astype(t).tobytes() for n, t in zip(numbers, (np.int64, np.int64, bool))),
                      values.tobytes(), values.min(axis=0).tobytes(), values.max(axis=0).tobytes()]
            names = ("ids", "labels", "anchors", "vectors", "low", "high")
            yield pa.RecordBatch.from_pylist([{"range": place, "block": block, "n": len(rows), **dict(zip(names, packed))}], pa.schema([
                ("range", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), *((name, pa.binary()) for name in names)]))
            block += 1


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit 63 bits."""
    reach = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if reach < 1 << 24:
        return (left.astype(np.float32) @ right.astype(np.float32).T).astype(np.int64)
    if reach < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _greatest(scores: np.ndarray, wanted: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the wanted scores that are at least the ``keep``-th greatest of their row."""
    values = np.where(wanted, scores, -_ANY)
    if values.shape[1] > keep:
        least = np.partition(values, values.shape[1] - keep, axis=1)[:, -keep]
        wanted = wanted & (values >= least[:, None])
    return np.nonzero(wanted)


QUERIES = "anchor_id bigint, label bigint, vector binary, positive_id bigint, least bigint, most bigint"


def _own_block(batches: Iterator[pa.RecordBatch], size: int, positives: int) -> Iterator[pa.RecordBatch]:
    """Each anchor with the score that its last positive has at least, judged by its own block."""
    for batch in batches:
        for block in batch.to_pylist():
            ids, labels, vectors = _unpack(block, size)
            at = np.flatnonzero(np.frombuffer(block["anchors"], bool))
            if not len(at):
                continue
            same = (labels[at, None] == labels) & (ids[at, None] != ids)
            scores = np.where(same, _products(vectors[at], vectors), -_ANY)
            least = np.partition(scores, len(ids) - positives, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(at), -_ANY)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(labels[at]), pa.array([v.tobytes() for v in vectors[at]], pa.binary()),
                                              pa.nulls(len(at), pa.int64()), pa.array(least), pa.array(np.full(len(at), _ANY))],
                                             ["anchor_id", "label", "vector", "positive_id", "least", "most"])


def _unpack(block: dict, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(block["ids"], np.int64), np.frombuffer(block["labels"], np.int64), np.frombuffer(block["vectors"]).reshape(-1, size)


def _reach(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each vector can have with one between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1e-9 * np.maximum(np.abs(least), np.abs(most))  # beyond 53 bits, sums of doubles are rounded
    return least - slack, most + slack


@dataclass
class Blocks:
    """Stored blocks of vectors. ``best`` finds the best scores in windows."""
    table: DataFrame
    size: int

    def best(self, queries: DataFrame, keep: int, same_label: bool) -> DataFrame:
        """The first ``keep`` vectors of each query by score, then id, with a score from ``least`` to ``most``.

        They have the anchor's label, or any other. Returns ``anchor_id``, ``positive_id``, ``vec_id``, ``score``
        and ``rank``. Reads the number of queries and of blocks when called.
        """
        size = self.size
        parts = max(1, -(-queries.count() * size * 8 // QUERY_BYTES))
        packs = max(1, -(-self.table.count() // ZONES))
        queries = queries.withColumn("part", F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(parts)).cast("int"))

        def choose(asked: pa.Table, zones: pa.Table) -> pa.Table:
            """The blocks that can hold a score in some window."""
            low, high = (np.array([np.frombuffer(z) for z in zones[c].to_pylist()]).reshape(-1, size) for c in ("low", "high"))
            needed = np.zeros(len(zones), bool)
            for part in asked.to_batches(max_chunksize=BLOCK_ROWS):
                vectors, (from_, to) = _query_vectors(part, size), _windows(part)
                least, most = _reach(vectors, low, high)
                needed |= ((most >= from_[:, None]) & (least <= to[:, None])).any(axis=0)
            return zones.select(["range", "block", "part"]).filter(pa.array(needed))

        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        zones = self.table.select("range", "block", "low", "high", F.pmod(F.xxhash64("block"), F.lit(packs)).cast("int").alias("pack"), every(parts).alias("part"))
        chosen = queries.withColumn("pack", every(packs)).groupBy("pack", "part").cogroup(zones.groupBy("pack", "part")).applyInArrow(
            choose, "range int, block bigint, part int")

        def read(asked: pa.Table, blocks: pa.Table) -> pa.Table:
            """The best of one range of blocks for one part of the queries."""
            found = []
            stored = [(*_unpack(b, size), np.frombuffer(b["low"])[None], np.frombuffer(b["high"])[None]) for b in blocks.to_pylist()]
            for part in asked.to_batches(max_chunksize=BLOCK_ROWS):
                vectors, (from_, to) = _query_vectors(part, size), _windows(part)
                anchor, positive = (part.column(c).fill_null(0).to_numpy() for c in ("anchor_id", "positive_id"))
                label, best = part.column("label").to_numpy(), np.zeros((3, 0), np.int64)
                for ids, labels, values, low, high in stored:
                    least, most = (x[:, 0] for x in _reach(vectors, low, high))
                    at = np.flatnonzero((most >= from_) & (least <= to))
                    scores = _products(vectors[at], values)
                    wanted = (scores >= from_[at, None]) & (scores <= to[at, None]) & (ids != anchor[at, None])
                    wanted &= (labels == label[at, None]) == same_label
                    row, column = _greatest(scores, wanted, keep)
                    best = np.concatenate([best, [at[row], scores[row, column], ids[column]]], axis=1)
                    order = np.lexsort((best[2], -best[1], best[0]))
                    best = best[:, order]
                    place = np.arange(len(order)) - np.searchsorted(best[0], best[0])
                    best = best[:, place < keep]
                    full = best[0][place[place < keep] == keep - 1]
                    from_[full] = np.maximum(from_[full], best[1][np.searchsorted(best[0], full, "right") - 1])
                found.append(pa.table({"anchor_id": anchor[best[0]], "positive_id": positive[best[0]], "vec_id": best[2], "score": best[1]}))
            return pa.concat_tables(found)

        ranges = chosen.select(F.col("range").alias("to_range"), F.col("part").alias("to_part")).distinct()
        asked = queries.join(ranges, F.col("part") == F.col("to_part")).groupBy("to_range", "to_part")
        blocks = self.table.select("block", "ids", "labels", "vectors", "low", "high").join(chosen, "block").groupBy("range", "part")
        found = asked.cogroup(blocks).applyInArrow(read, "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def _query_vectors(part: pa.RecordBatch, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(-1, size)


def _windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return part.column("least").to_numpy().copy(), part.column("most").to_numpy()


def store_blocks(rows: DataFrame, scale: int) -> Blocks | None:
    """Write ``vec_id``, ``label``, ``embedding`` and ``anchor`` as blocks along the curve; None without vectors."""
    spark = rows.sparkSession
    shape = _shape(rows)
    if shape is None:
        return None

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = _vectors(batch, shape.size)
            yield kept.append_column("key", pa.array((shape.keys(values) ^ np.uint64(1 << 63)).view(np.int64)))

    schema = "vec_id bigint, label bigint, embedding array<double>, anchor boolean, key bigint"
    ranges = max(LEAST_RANGES, -(-rows.count() * shape.size * 8 // RANGE_BYTES))
    path = scratch_path(spark, "vector-blocks")
    # Equal vectors share a key; the id lets even those fall into different ranges.
    rows.mapInArrow(keyed, schema).repartitionByRange(ranges, "key", "vec_id").sortWithinPartitions("key", "vec_id").drop("key").mapInArrow(
        lambda batches: _as_blocks(batches, shape.size, scale), BLOCKS).write.parquet(path)
    return Blocks(spark.read.schema(BLOCKS).parquet(path), shape.size)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that score clearly lower.

    Takes ``vec_id`` (bigint), ``label`` and ``embedding``; other columns serve only ``anchor``, which marks
    the anchors. A score is the inner product of the components as whole numbers, ``floor(scale * x)``, and must fit
    a bigint. Higher scores come first, then smaller ids. An anchor's positives are its first ``positives`` vectors of the same label. Their
    negatives are the first ``negatives`` of any other label that score ``low`` to ``high`` per cent of the positive.

    Rows without an id or label take no part, nor do vectors that are null, have a null or non-finite component,
    or another length than most. Of rows that share an id, the one with the smallest label, then vector, takes part.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    row = F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"),
                   F.coalesce(anchor, F.lit(False)).alias("anchor"))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(usable).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")
    blocks = store_blocks(rows, scale)
    if blocks is None:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")

    path = scratch_path(spark, "anchors")
    size = blocks.size
    blocks.table.select("ids", "labels", "anchors", "vectors").mapInArrow(lambda batches: _own_block(batches, size, positives), QUERIES).write.parquet(path)
    anchors = spark.read.schema(QUERIES).parquet(path)

    path = scratch_path(spark, "positives")
    schema = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint, rank int"
    blocks.best(anchors, positives, same_label=True).write.parquet(path)
    best = spark.read.schema(schema).parquet(path).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = best.join(anchors.select("anchor_id", "label", "vector"), "anchor_id").select(
        "anchor_id", "label", "vector", "positive_id",
        F.ceil(F.col("positive_score") * F.lit(low).cast("decimal(20,0)") / 100).cast("bigint").alias("least"),
        F.floor(F.col("positive_score") * F.lit(high).cast("decimal(20,0)") / 100).cast("bigint").alias("most")).filter("least <= most")
    return blocks.best(windows, negatives, same_label=False).join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
