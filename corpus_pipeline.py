"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix, and write token shards."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from brinescope.llm import queries
from brinescope.llm.decontamination import drop_contaminated
from brinescope.llm.mixing import sample_to_targets
from brinescope.llm.near_duplicates import drop_near_duplicates
from brinescope.llm.toxicity import drop_toxic
from brinescope.session import configure, new_output_dir
from brinescope.sources.sinks import persist_stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic(docs, queries.toxicity_model(spark, data_dir), queries.TOXIC_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity of 80 per cent or more."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled to the target mix of sources, languages and topics."""
    return sample_to_targets(docs)


def token_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Binary shards of shuffled token sequences; returns where each sequence lies and which documents it holds."""
    return queries.shard_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir; each stage reads what the one before has written.

    The result has a row for each token sequence.  Stage tables stay in the shared work folder.
    """
    configure(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_stage(spark, stage(spark, docs, data_dir), new_output_dir(spark, f"corpus-{name}"))
    return docs
