"""From raw documents to training shards, one stage after another.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps; its
result is written and read again before the next stage, so a lost executor repeats at
most one stage.

NULL and empty texts fail the quality rules, so they go in the first stage. Repeated rows are one
group of near duplicates, of which the second stage keeps one row. Where several rows serve
equally well, the operators settle ties by ids and hashes, so a rerun gives the same documents. Extra
columns pass through all stages unchanged, but for one named like the last stage's shard.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from callpulse.llm.decontamination import drop_contaminated
from callpulse.llm.mixing import repeat_to_weights
from callpulse.llm.quality_rules import keep_good_documents
from callpulse.llm.sharding import assign_shards
from callpulse.llm.simhash import keep_one_per_group
from callpulse.session import shared_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base limits or are mostly boilerplate."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return repeat_to_weights(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to every document the shard it is written to."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; intermediate tables lie in the cluster's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = shared_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
