"""One function per corpus job: (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination, jaccard_join, language_id, language_model, mixing, personal_data, quality_rules, sentence_spans,
    sharding, substring_dedup, toxicity, vector_codes,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_sources(spark, _table(spark, sf_dir, "documents"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.quality_report(_table(spark, sf_dir, "documents"))


def shard_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of near equal bytes."""
    plan = sharding.shard_plan(spark, _table(spark, sf_dir, "documents"), 24)
    return plan.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(held_out: int) -> Column:
    """True for the fifth of the documents, by checksum of the id, that is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == held_out


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.labelled_sample(docs, labels, ~_fold(0)))
    return scores.select("doc_id", _fold(0).alias("held_out"), "score", "predicted", "matches")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the marked languages of four fifths of them."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.identify_languages(docs, docs.where(~_fold(0)).select("text", "lang"))
    return found.select("doc_id", _fold(0).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and how much of it."""
    return decontamination.find_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def repeated_sentence_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated sentence spans leaves of every document."""
    left = sentence_spans.remove_repeated_spans(_table(spark, sf_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
        "n_sentences", "n_removed_sentences",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of similar documents and number of similar texts for every document."""
    return jaccard_join.similar_documents(spark, _table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a language model of four fifths of them."""
    scored = language_model.score_documents(spark, _table(spark, sf_dir, "documents"), ~_fold(1))
    return scored.select("doc_id", _fold(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing strings that an earlier document holds leaves of every document."""
    left = substring_dedup.remove_repeated_strings(_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document and the terms that give it away, as spans of code points."""
    found = personal_data.find_disclosures(spark, _table(spark, sf_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"))


def vector_codes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compressed code and error of every embedding, with a digest of the codebooks."""
    coded, books = vector_codes.compress(spark, _table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
