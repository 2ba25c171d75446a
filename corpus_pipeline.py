"""Prepare a corpus: from raw documents to token ids.

Each stage works on what the one before it kept. Results are written as Parquet and read again, so
that a stage can be repeated on its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight.llm.benchmark_leaks import remove_leaking
from cargosight.llm.jobs import piece_model
from cargosight.llm.language_id import keep_known_languages
from cargosight.llm.ngram_join import keep_one_of_similar
from cargosight.llm.personal_data import find_personal_data, learn_credentials
from cargosight.llm.pieces import encode_texts
from cargosight.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; fill in a missing ``lang``."""
    return keep_known_languages(docs)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its word n-grams."""
    return keep_one_of_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return remove_leaking(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = find_personal_data(docs, learn_credentials(docs), mask=True)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' SentencePiece ids, with what is needed to choose among them."""
    return encode_texts(docs, piece_model()).select("doc_id", "lang", "source", "pieces")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("known language", known_language),
    ("one of similar", one_of_similar),
    ("without benchmarks", without_benchmarks),
    ("masked personal data", masked_personal_data),
    ("as pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
