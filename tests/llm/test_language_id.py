"""Language identification: exact code lengths, held-out accuracy and odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from cargosight.llm.language_id import SYMBOLS, _code_lengths, identify_languages, keep_known_languages, learn_languages


def test_code_lengths_are_of_a_complete_code():
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.02, SYMBOLS**3) * rng.integers(1, 50, SYMBOLS**3)
    for c in (counts, np.zeros(SYMBOLS**3, int)):
        chance = np.exp2(-_code_lengths(c)).reshape(-1, SYMBOLS)
        assert np.allclose(chance.sum(axis=1), 1)


def test_held_out_accuracy(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    model = learn_languages(docs.filter("doc_id % 2 = 0"))
    found = identify_languages(docs.filter("doc_id % 2 = 1"), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_odd_rows(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "x", None)],
                                 "doc_id bigint, text string, lang string")
    model = learn_languages(docs)
    asked = spark.createDataFrame([(None, "the mat", "a"), (2, "und der", None), (3, None, "b"), (4, "", "b"), (5, "12 € !", "b"), (6, "日本", "b"), (6, "the " * 300000, "b")],
                                  "doc_id bigint, text string, score string")
    got = identify_languages(asked, model).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", got[5].lang_pred, "en"]
    assert got[5].lang_pred != "und" and all(0 <= r.score <= 1 for r in got)
    empty = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(asked, empty).collect()} == {"und"}


def test_foreign_texts_and_noise_are_in_no_known_language(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "text", "lang")
    hidden = docs.withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    # Made-up cases: Vietnamese, Finnish and Russian sentences, and random letters.
    rng = random.Random(5)
    foreign = ["Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền.",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
               "Все люди рождаются свободными и равными в своем достоинстве и правах.",
               *("".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)) for _ in range(20))]
    more = spark.createDataFrame([(10**6 + k, text, None) for k, text in enumerate(foreign)], docs.schema)
    kept = keep_known_languages(hidden.unionByName(more))
    assert kept.filter(f"doc_id >= {10**6}").count() == 0
    assert kept.count() >= 0.995 * docs.count() and kept.filter("lang is null").count() == 0


def test_all_rows_stay_without_labels(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(1, "the cat sat", None), (2, None, None), (3, "12", None)], "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == [1, 2, 3]
