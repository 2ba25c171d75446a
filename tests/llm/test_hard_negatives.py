"""Hard negatives against a plain search, and the parts that choose blocks."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from cargosight.llm import hard_negatives
from cargosight.llm.hard_negatives import hilbert_keys, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, block string, score int"


def plain(rows, every):
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and len(v) == 6 and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in rows:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in rows if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            out += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fitting, 1)]
    return sorted(out)


def test_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "QUERY_BYTES", 600)  # several parts, even of few anchors
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    rows = [(int(i), int(rng.integers(4)), (centres[rng.integers(5)] * 2 + rng.normal(size=6)).round(1).tolist()) for i in range(700)]
    rows += [(700 + i, 1, [0.5] * 6) for i in range(90)] + [(800 + i, 2, [0.4] * 6) for i in range(30)]
    rows += [(None, 1, [0.5] * 6), (900, None, [0.5] * 6), (901, 1, None), (902, 1, [None] * 6), (910, 3, []),
             (903, 1, [float("nan")] * 6), (904, 1, [float("inf")] + [0.0] * 5), (905, 9, [1.0] * 6), (920, 1, [0.0] * 6), (930, 1, [1.0] * 5)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:50]], SCHEMA).repartition(4)
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows, 10)


def test_curve_visits_neighbours():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert sorted(hilbert_keys(cells, 3).tolist()) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_blocks_out_of_reach_are_not_chosen():
    low, high = np.array([[-1.0, 2.0]]), np.array([[1.0, 3.0]])
    least, most = hard_negatives._reach(np.array([[2.0, -1.0]]), low, high)
    assert math.isclose(least[0, 0], -5, abs_tol=1e-6) and math.isclose(most[0, 0], 0, abs_tol=1e-6)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, 1, None, "x", 1)], SCHEMA), F.lit(True)).count() == 0
