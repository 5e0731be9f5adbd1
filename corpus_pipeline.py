"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents again; the last
one adds the shard that a document belongs to. `sf_dir` is the folder that holds the tables
`labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from skyledger.llm.staging import staged

SHARDS = 24


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon finds toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labelled = toxicity.labelled_sample(docs, labels, F.lit(True))
    return toxicity.drop_toxic(docs, labelled)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of similar ones."""
    return jaccard_join.one_of_each(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source meets its target weight."""
    return mixing.mixed_documents(spark, docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard, for shards of near equal bytes."""
    return sharding.sharded_documents(spark, docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
