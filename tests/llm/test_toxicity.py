"""Toxicity scores: held-out accuracy and odd rows."""

import os

from pyspark.sql import functions as F

from cargosight.llm.toxicity import learn_toxicity, score_toxicity


def test_held_out_accuracy(spark, sf_dir):
    root = os.path.dirname(sf_dir)
    docs = spark.read.parquet(os.path.join(root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(root, "sf0.1", "labels.parquet"))
    model = learn_toxicity(docs.filter("doc_id % 3 != 1"), labels)
    found = score_toxicity(docs.filter("doc_id % 3 = 1"), model).join(labels, "doc_id")
    right = found.groupBy("toxic").agg(F.avg((F.col("score") >= 0.7).cast("int")).alias("flagged"))
    flagged = {r.toxic: r.flagged for r in right.collect()}
    assert flagged[1] > 0.8 and flagged[0] < 0.02
    # Made-up rows: null, empty and long texts, and a column named like a feature.
    odd = spark.createDataFrame([(1, None, 1), (1, "", 2), (None, "!?! 123", 3), (4, "word " * 300000, 4)], "doc_id bigint, text string, score int")
    rows = score_toxicity(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows) and rows[0].score == rows[1].score


def test_labels_of_one_class(spark):
    docs = spark.createDataFrame([(i, "some words") for i in range(9)], "doc_id bigint, text string")
    for toxic, share in ((0, 0), (1, 1)):
        labels = spark.createDataFrame([(i, toxic) for i in range(9)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
        assert {r.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()} == {share}
    nothing = learn_toxicity(docs, labels.limit(0))
    assert {r.score for r in score_toxicity(docs, nothing).collect()} == {0}
