"""Jobs over a folder of tables: ``(spark, src) -> DataFrame`` with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargosight.llm.benchmark_leaks import find_leaks
from cargosight.llm.document_sketch import fingerprint_with_neighbours
from cargosight.llm.language_id import identify_languages, learn_languages
from cargosight.llm.ngram_join import join_similar
from cargosight.llm.packing import pack_documents
from cargosight.llm.personal_data import BASE_KINDS, find_personal_data, learn_credentials
from cargosight.llm.phrases import mine_phrases
from cargosight.llm.pieces import PieceModel, encode_texts
from cargosight.llm.substring_dedup import remove_repeated_passages
from cargosight.llm.suffix_dedup import remove_repeated_strings
from cargosight.llm.toxicity import learn_toxicity, score_toxicity
from cargosight.llm.url_rules import SPAM_HOSTS, Rule, judge_urls

URL_RULES = (
    Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"), Rule("block", "net/fr/"), *SPAM_HOSTS,
)


def _documents(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.parquet(f"{src}/documents.parquet")


def _total_length(spans: str) -> Column:
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, span: total + span["length"])


def repeated_passages(spark: SparkSession, src: str) -> DataFrame:
    """What is left of each document without passages of 50 words that earlier documents hold."""
    kept = remove_repeated_passages(_documents(spark, src), size=50)
    return kept.select("doc_id", "n_words", _total_length("spans").alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, src: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur anywhere else."""
    kept = remove_repeated_strings(_documents(spark, src), size=200)
    return kept.select(
        "doc_id", "n_bytes", _total_length("spans").alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _held_out() -> Column:
    """Marks a third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_fingerprints(spark: SparkSession, src: str) -> DataFrame:
    """Fingerprints of each document and of a version of it that is half another document."""
    return fingerprint_with_neighbours(_documents(spark, src))


def document_languages(spark: SparkSession, src: str) -> DataFrame:
    """The language of each document, by models learned from two thirds of them."""
    docs = _documents(spark, src)
    model = learn_languages(docs.filter(~_held_out()))
    return identify_languages(docs.select("doc_id", "text", _held_out().alias("held_out")), model).drop("text")


def page_verdicts(spark: SparkSession, src: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return judge_urls(spark.read.parquet(f"{src}/pages.parquet"), URL_RULES)


def document_toxicity(spark: SparkSession, src: str) -> DataFrame:
    """How likely each document is toxic, by a model learned from the labels of two thirds of them."""
    docs = _documents(spark, src).select("doc_id", "text", _held_out().alias("held_out"))
    labels = spark.read.parquet(f"{src}/labels.parquet")
    model = learn_toxicity(docs.filter("not held_out"), labels)
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, src: str) -> DataFrame:
    """Where each document holds personal data, with a count per kind."""
    docs = _documents(spark, src).select("doc_id", "text")
    found = find_personal_data(docs, learn_credentials(docs)).drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, src: str) -> DataFrame:
    """Which documents hold which benchmark items, verbatim or edited."""
    return find_leaks(_documents(spark, src), spark.read.parquet(f"{src}/benchmark.parquet"))


def piece_model(folder: str | None = None) -> PieceModel:
    """The SentencePiece model in a folder of tokenizer files, ``TOKENIZER_DIR`` by default."""
    return PieceModel.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, src: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to the same text."""
    encoded = encode_texts(_documents(spark, src).select("doc_id", "text"), piece_model(), check=True)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")


def similar_documents(spark: SparkSession, src: str) -> DataFrame:
    """Which documents share at least 0.8 of their word 5-grams, as classes, links and groups."""
    return join_similar(_documents(spark, src))


def packed_documents(spark: SparkSession, src: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in sequences of 4,096 token ids.

    ``tokenizer`` is a model file, by default the word tokenizer in the folder ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = pack_documents(_documents(spark, src), file.read())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def corpus_phrases(spark: SparkSession, src: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return mine_phrases(_documents(spark, src))
