"""Comparing report models.  All texts and scores are made up for the tests."""

import random
import time

import numpy as np
import pytest

from skyledger import jobs
from skyledger.reports import compare

SCORES = "lang string, ref_id long, model string, f double"


def plain(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence_equals_the_plain_program():
    draw = random.Random(3)
    for _ in range(2000):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(25))] for _ in range(2))
        assert compare.common_subsequence(a, b) == plain(a, b)


def test_long_texts_are_scored_whole():
    draw, start = random.Random(4), time.monotonic()
    a = [str(draw.randrange(500)) for _ in range(50_000)]
    b = a[:20_000] + ["only here"] * 10_000 + a[20_000:]
    assert compare.common_subsequence(a, b) == 50_000
    assert time.monotonic() - start < 30


def test_scores_of_odd_texts(spark):
    refs = spark.createDataFrame([(1, "en", "The sun was out"), (2, "en", None), (3, None, "x")], "ref_id long, lang string, report string")
    drafts = spark.createDataFrame(
        [(1, "a", "the SUN came out, it was"), (1, "a", None), (1, "b", ""), (2, "a", "x"), (3, "b", "x"), (9, "a", "x")],
        "ref_id long, model string, text string")
    got = {(r["ref_id"], r["model"]): r["f"] for r in compare.scores(drafts, refs).collect()}
    assert got == {(1, "a"): pytest.approx(0.3), (1, "b"): 0.0, (2, "a"): 0.0, (3, "b"): 1.0}


def test_intervals_equal_redrawing_and_ignore_partitioning(spark):
    draw = np.random.default_rng(5)
    a, b = draw.normal(0.5, 0.1, 200), draw.normal(0.48, 0.1, 200)
    rows = [("en", i, "m1", float(x)) for i, x in enumerate(a)] + [("en", i, "m2", float(x)) for i, x in enumerate(b)]
    rows += [("de", i, m, f) for i in range(40) for m, f in (("m1", 0.2), ("m2", 0.9))] + [("de", 99, "m3", 1.0)]
    df = spark.createDataFrame(rows, SCORES)
    first, second = (sorted(map(tuple, compare.compare_models(df.repartition(n)).collect())) for n in (1, 7))
    assert [r[:4] + r[7:] for r in first] == [r[:4] + r[7:] for r in second]
    de, en = first
    assert de[:4] == ("de", "m1", "m2", 40) and de[9] == "m2" and de[7] == pytest.approx(-0.7) == de[8]
    diff = a - b
    redrawn = [diff[draw.integers(0, 200, 200)].mean() for _ in range(20_000)]
    low, high = np.quantile(redrawn, [0.025, 0.975])
    assert en[6] == pytest.approx(diff.mean()) and abs(en[7] - low) < 0.1 * (high - low) and abs(en[8] - high) < 0.1 * (high - low)


def test_intervals_cover_the_true_difference(spark):
    """Over 200 made-up comparisons with a true difference of 0.1, about 95 % of the intervals hold it."""
    draw = np.random.default_rng(6)
    rows = [(f"l{k}", i, m, float(draw.normal(mean, 0.2))) for k in range(200) for i in range(50) for m, mean in (("a", 0.6), ("b", 0.5))]
    found = compare.compare_models(spark.createDataFrame(rows, SCORES)).collect()
    assert 0.89 <= np.mean([r["low"] <= 0.1 <= r["high"] for r in found]) <= 0.985


def test_models_of_the_tables(spark, sf01):
    found = jobs.compare_report_models(spark, sf01).collect()
    assert found and all(r["model_a"] < r["model_b"] and r["low"] - 1e-9 <= r["diff"] <= r["high"] + 1e-9 for r in found)
