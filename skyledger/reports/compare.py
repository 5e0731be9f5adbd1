"""Whether one report model really writes better than another, by ROUGE-L with confidence intervals.

ROUGE-L (Lin, 2004) scores a draft by the longest common subsequence of its and the reference's
tokens.  The interval of a difference in mean score comes from a bootstrap: the references are redrawn
many times, each with a weight from a Poisson distribution of mean one.  Such weights need no view of
the other references, so every task draws for its own rows and only sums travel.  They derive from
seed and reference, and the sums are of whole numbers, so any partitioning gives the same intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from skyledger.functions.text import tokens

REDRAWS = 4000
UNIT = 1 << 40  # scores are summed as multiples of 1 / UNIT


def common_subsequence(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence.

    One bit for each token of `b` tells whether the length grows there; a token of `a` updates all
    bits at once, so long texts take a few operations a token.
    """
    places: dict[str, int] = {}
    for i, token in enumerate(b):
        places[token] = places.get(token, 0) | 1 << i
    full = (1 << len(b)) - 1
    flat = full
    for token in a:
        hit = flat & places.get(token, 0)
        flat = ((flat + hit) | (flat - hit)) & full
    return len(b) - flat.bit_count()


@F.pandas_udf(DoubleType())
def rouge_l(draft: pd.Series, reference: pd.Series) -> pd.Series:
    """ROUGE-L F1 of token lists; 0 when either has no tokens."""
    # F1 of L/drafted and L/referred tokens is 2L over the sum of both.
    return pd.Series([
        2 * common_subsequence(list(d), list(r)) / (len(d) + len(r)) if len(d) and len(r) else 0.0
        for d, r in zip(draft, reference)], dtype=float)


def scores(drafts: DataFrame, refs: DataFrame) -> DataFrame:
    """Mean ROUGE-L per reference and model: (lang, ref_id, model, f)."""
    pairs = drafts.select("ref_id", "model", F.col("text").alias("draft")).join(refs.select("ref_id", "lang", "report"), "ref_id")
    scored = pairs.select("lang", "ref_id", "model", rouge_l(tokens(F.col("draft")), tokens(F.col("report"))).alias("f"))
    return scored.groupBy("lang", "ref_id", "model").agg(F.avg("f").alias("f"))


def _weights(ref_id: int, seed: int) -> np.ndarray:
    """How often each redraw takes this reference."""
    key = int.from_bytes(blake2b(f"{seed}:{ref_id}".encode(), digest_size=16).digest(), "big")
    return np.random.Generator(np.random.Philox(key=key)).poisson(1.0, REDRAWS)


def redrawn_sums(paired: DataFrame, seed: int = 42) -> DataFrame:
    """Sums over each redraw of the references of every language and pair of models.

    `paired` has (lang, model_a, model_b, ref_id, diff).  Returns (lang, model_a, model_b, redraw, drawn, total).
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                weights = _weights(row.ref_id, seed)
                at = sums.setdefault((row.lang, row.model_a, row.model_b), np.zeros((2, REDRAWS), np.int64))
                at += np.stack([weights, weights * round(row.diff * UNIT)])
        for (lang, a, b), (drawn, total) in sums.items():
            yield pd.DataFrame({"lang": lang, "model_a": a, "model_b": b, "redraw": np.arange(REDRAWS), "drawn": drawn, "total": total})

    sums = paired.mapInPandas(summed, "lang string, model_a string, model_b string, redraw int, drawn long, total long")
    # The sum over many references can pass the range of a long.
    return sums.groupBy("lang", "model_a", "model_b", "redraw").agg(
        F.sum("drawn").alias("drawn"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def compare_models(scored: DataFrame, seed: int = 42) -> DataFrame:
    """Each two models of a language on the references that both wrote for.

    `f_a` and `f_b` are their mean scores, `low` and `high` bound the difference with 95 % confidence,
    and `better` names a model only if the whole interval speaks for it.
    """
    a = scored.select("lang", "ref_id", F.col("model").alias("model_a"), F.col("f").alias("f_a"))
    b = scored.select(F.col("lang").alias("b_lang"), F.col("ref_id").alias("b_ref"), F.col("model").alias("model_b"), F.col("f").alias("f_b"))
    same = a["lang"].eqNullSafe(b["b_lang"]) & (a["ref_id"] == b["b_ref"]) & (a["model_a"] < b["model_b"])
    paired = a.join(b, same).select("lang", "model_a", "model_b", "ref_id", "f_a", "f_b", (F.col("f_a") - F.col("f_b")).alias("diff"))
    pair = ["lang", "model_a", "model_b"]
    means = paired.groupBy(*pair).agg(F.count("*").alias("n"), F.avg("f_a").alias("f_a"), F.avg("f_b").alias("f_b"))
    sums = redrawn_sums(paired.select(*pair, "ref_id", "diff"), seed)
    redrawn = F.col("total").cast("double") / F.col("drawn") / F.lit(float(UNIT))
    bounds = sums.where(F.col("drawn") > 0).groupBy(*pair).agg(F.percentile(redrawn, F.array(F.lit(0.025), F.lit(0.975))).alias("at"))
    r = bounds.select(*[F.col(c).alias(f"r_{c}") for c in pair], F.col("at")[0].alias("low"), F.col("at")[1].alias("high"))
    joined = means.join(r, means["lang"].eqNullSafe(r["r_lang"]) & (means["model_a"] == r["r_model_a"]) & (means["model_b"] == r["r_model_b"]))
    better = F.when(F.col("low") > 0, F.col("model_a")).when(F.col("high") < 0, F.col("model_b"))
    return joined.select(*pair, "n", "f_a", "f_b", (F.col("f_a") - F.col("f_b")).alias("diff"), "low", "high", better.alias("better"))
