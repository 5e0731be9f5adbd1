"""Training text, splits, reports and ROUGE.  Texts here are made up for the tests."""

import unicodedata
from collections import Counter

import regex
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.text import collapse_ws, nfc, one_decimal
from skyledger.reports import rouge, training
from tests.helpers import rows_of


def test_one_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(22.25,), (-22.25,), (0.05,), (-0.04,), (1.0,), (None,)], "x double")
    got = [r[0] for r in df.select(one_decimal(F.col("x"))).collect()]
    assert got == ["22.3", "-22.3", "0.1", "0.0", "1.0", None]


def test_clean_text_is_idempotent_and_nfc(spark):
    s = "Café  au\n\tlait "  # decomposed e-acute, padded and with a tab
    df = spark.createDataFrame([(s,), (unicodedata.normalize("NFC", s),)], "t string")
    once = df.select(collapse_ws(nfc(F.col("t"))).alias("t"))
    twice = once.select(collapse_ws(nfc(F.col("t"))).alias("t"))
    assert [r[0] for r in once.collect()] == ["Café au lait"] * 2
    assert once.collect() == twice.collect()


def brute_rouge(d, r, n):
    def grams(text):
        toks = regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", text or "").lower())
        return Counter(tuple(toks[i:i + n]) for i in range(len(toks) - n + 1))
    gd, gr = grams(d), grams(r)
    o = sum((gd & gr).values())
    p = o / sum(gd.values()) if gd else 0.0
    rc = o / sum(gr.values()) if gr else 0.0
    return p, rc, (2 * p * rc / (p + rc) if p + rc else 0.0)


def test_rouge_matches_brute_force(spark):
    refs = spark.createDataFrame(
        [(1, "the cat sat on the mat"), (2, "Ünïcode  text, with ÉCOLE"), (3, None)], "ref_id bigint, report string"
    )
    drafts = spark.createDataFrame([
        (1, 1, "m", "the the cat sat"), (2, 1, "m", ""), (3, 2, "m", "unicode text with école école"),
        (4, 3, "m", "anything"), (5, 1, "m", None),
    ], "draft_id bigint, ref_id bigint, model string, text string")
    got = {r["draft_id"]: r for r in rows_of(rouge.report_rouge(drafts, refs))}
    texts = {1: "the cat sat on the mat", 2: "Ünïcode  text, with ÉCOLE", 3: None}
    for did, rid, _, text in drafts.collect():
        for n in (1, 2):
            p, r, f = brute_rouge(text, texts[rid], n)
            row = got[did]
            assert abs(row[f"r{n}_p"] - p) < 1e-12 and abs(row[f"r{n}_r"] - r) < 1e-12
            assert abs(row[f"r{n}_f"] - f) < 1e-12


def test_split_is_a_function_of_group(spark, sf01):
    a = {r["id"]: r["split"] for r in rows_of(jobs.dataset_split(spark, sf01))}
    texts = jobs.training_text(spark, sf01).repartition(5).orderBy(F.rand(7))
    b = {r["id"]: r["split"] for r in rows_of(training.dataset_split(texts))}
    assert a == b
    groups = spark.range(20000).select(
        F.col("id").alias("city_id"), F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 50).cast("int")).alias("day")
    ).select(training.split_of(F.col("city_id"), F.col("day")).alias("s"))
    share = {r["s"]: r["count"] / 20000 for r in groups.groupBy("s").count().collect()}
    assert abs(share["train"] - 0.8) < 0.02 and abs(share["validation"] - 0.1) < 0.02


def test_training_text_format(spark, sf01):
    row = jobs.training_text(spark, sf01).orderBy("id").first()
    assert row["input_text"].startswith("city: ")
    assert "; time: " in row["input_text"] and " UTC; temp: " in row["input_text"]
