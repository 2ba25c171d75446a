"""The stages' decisions on a small corpus with planted cases, and on odd rows."""

import os

import corpus_pipeline
from cargosight.llm.jobs import piece_model
from cargosight.llm.pieces import decode_texts


def test_stages(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    item = spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")).first()["text"]
    text = docs.filter("doc_id = 3").first()["text"]
    # Made-up cases: a near copy, a leak, personal data, no language, nulls and a repeated row.
    more = [(10**6, text + " more", "en", "s", 1), (10**6 + 1, "It says: " + item + " and more", "en", "s", 1),
            (10**6 + 2, "Write to the man at someone@example.org or so", "en", None, 1), (10**6 + 3, "123 !!", None, "s", 1),
            (10**6 + 4, None, None, None, None), (None, "the thing that was", None, None, None)]
    table = docs.unionByName(spark.createDataFrame([*more, more[2]], docs.schema))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = decode_texts(corpus_pipeline.run(spark, str(tmp_path)), piece_model()).collect()
    found = {r.doc_id: r.decoded for r in rows}
    assert len(found) == len(rows)
    assert not {10**6, 10**6 + 1, 10**6 + 3, 10**6 + 4} & set(found)
    assert found[10**6 + 2] == "Write to the man at <email> or so" and found[None] == "the thing that was"
    assert len(found) > 0.8 * docs.count()


def test_empty_table(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, sf_dir)
        assert made.count() == 0
        docs = made if made.columns == docs.columns else docs
