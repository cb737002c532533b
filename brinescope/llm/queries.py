"""The operators applied to whole tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brinescope.llm import (
    decontamination,
    lexical_search,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    repeated_passages,
    token_shards,
    top_products,
    toxicity,
    url_filter,
)
from brinescope.llm.url_filter import UrlRule
from brinescope.session import configure, new_output_dir

URL_RULES = (
    UrlRule("com", "/", True), UrlRule("example.com", "/en/", False), UrlRule("www.example.com", "/en/", True),
    UrlRule("net", "/es/", False), UrlRule("net", "/fr/", False),
)
TOXIC_SCORE = 0.3
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by checksum of the id, whose labels no model sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The classifier, fitted on labels of documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(_table(spark, data_dir, "documents"), labels)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: three-word shingles, similarity of 85 per cent or more."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item, its place and the number of changed words."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in each document; base_sha256 is a digest of what the patterns alone find."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")


def source_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rate and draw of each document for a mix closer to even over sources, languages and topics."""
    return mixing.mixing_rates(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the trust that reaches its host."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; held_out marks those whose labels the classifier has not seen."""
    scored = toxicity.score(_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Write docs as token shards to a new folder of the shared work folder; one row for each sequence in training order."""
    spark = docs.sparkSession
    ranks = token_shards.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    path = new_output_dir(spark, "token-shards")
    path = path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"
    return token_shards.write_token_shards(docs, ranks, path)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token shards."""
    return shard_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document and whether it passes the quality rules; a document's source is its host."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents hold already, and a digest of what remains."""
    found = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector the ten others with the largest inner products."""
    return top_products.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item the ten documents that a lexical search ranks highest."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
