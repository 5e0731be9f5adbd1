"""ROUGE-1 and ROUGE-2 scoring of report drafts against reference reports (Lin, 2004).

Texts are NFC-normalised, lower-cased and split into tokens (runs of letters,
marks or digits).  n-gram multisets are counted by exploding the n-grams and
aggregating per (draft, n, gram), so the work is spread over the cluster by
gram; the overlap is the sum of the smaller counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import tokens


def ngrams(toks: Column, n: int) -> Column:
    """The n-grams of a token array as space-joined text (tokens hold no spaces)."""
    if n == 1:
        return toks
    return F.transform(
        F.sequence(F.lit(0), F.size(toks) - n),
        lambda i: F.concat_ws(" ", *[F.get(toks, i + k) for k in range(n)]),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def report_rouge(drafts: DataFrame, refs: DataFrame) -> DataFrame:
    """Per draft: ROUGE-1 and ROUGE-2 precision, recall and F1 against its reference."""
    pairs = drafts.select("draft_id", "ref_id", "model", F.col("text").alias("d_text")).join(
        refs.select("ref_id", F.col("report").alias("r_text")), "ref_id"
    )
    toks = pairs.select("draft_id", tokens(F.col("d_text")).alias("dt"), tokens(F.col("r_text")).alias("rt"))
    grams = []
    for n in (1, 2):
        for side, col in (("d", "dt"), ("r", "rt")):
            g = F.when(F.size(col) >= n, ngrams(F.col(col), n)).otherwise(F.array().cast("array<string>"))
            grams.append(toks.select("draft_id", F.lit(n).alias("n"), F.lit(side).alias("side"),
                                     F.explode(g).alias("gram")))
    allg = grams[0]
    for g in grams[1:]:
        allg = allg.unionByName(g)
    per_gram = allg.groupBy("draft_id", "n", "gram").agg(
        F.count_if(F.col("side") == "d").alias("cd"), F.count_if(F.col("side") == "r").alias("cr")
    )
    per_n = per_gram.groupBy("draft_id").agg(
        *[F.sum(F.when(F.col("n") == n, F.least("cd", "cr"))).alias(f"o{n}") for n in (1, 2)],
        *[F.sum(F.when(F.col("n") == n, F.col("cd"))).alias(f"d{n}") for n in (1, 2)],
        *[F.sum(F.when(F.col("n") == n, F.col("cr"))).alias(f"r{n}") for n in (1, 2)],
    )
    scored = pairs.select("draft_id", "ref_id", "model").join(per_n, "draft_id", "left").na.fill(
        0, [f"{p}{n}" for p in "odr" for n in (1, 2)]
    )
    cols = []
    for n in (1, 2):
        p = _safe_div(F.col(f"o{n}").cast("double"), F.col(f"d{n}"))
        r = _safe_div(F.col(f"o{n}").cast("double"), F.col(f"r{n}"))
        f1 = _safe_div(2 * p * r, p + r)
        cols += [p.alias(f"r{n}_p"), r.alias(f"r{n}_r"), f1.alias(f"r{n}_f")]
    return scored.select("draft_id", "ref_id", "model", *cols)


def rouge_by_model(scores: DataFrame, refs: DataFrame) -> DataFrame:
    """Mean ROUGE F1 per (model, lang); `best` marks each language's top model by ROUGE-2."""
    s = scores.join(refs.select("ref_id", "lang"), "ref_id")
    agg = s.groupBy("model", "lang").agg(
        F.count(F.lit(1)).alias("n"), F.avg("r1_f").alias("r1_f_mean"), F.avg("r2_f").alias("r2_f_mean")
    )
    w = Window.partitionBy("lang").orderBy(F.col("r2_f_mean").desc(), F.col("model").asc())
    return agg.withColumn("best", F.row_number().over(w) == 1)


# Reference SQL (DuckDB dialect) for ROUGE: NFC, lower case, tokens of letters,
# marks and digits; n-gram multiset overlap per draft.
_TOKENS = "regexp_extract_all(lower(nfc_normalize(coalesce({x}, ''))), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')"

REPORT_ROUGE_SQL = f"""
WITH p AS (
  SELECT d.draft_id, d.ref_id, d.model, {_TOKENS.format(x="d.text")} AS dt, {_TOKENS.format(x="r.report")} AS rt
  FROM report_drafts d JOIN report_refs r USING (ref_id)
), g AS (
  SELECT draft_id, 1 AS n, 'd' AS side, unnest(dt) AS gram FROM p
  UNION ALL SELECT draft_id, 1, 'r', unnest(rt) FROM p
  UNION ALL SELECT draft_id, 2, 'd', dt[i] || ' ' || dt[i + 1] FROM p, range(1, len(dt)) t(i)
  UNION ALL SELECT draft_id, 2, 'r', rt[i] || ' ' || rt[i + 1] FROM p, range(1, len(rt)) t(i)
), c AS (
  SELECT draft_id, n, gram, count(*) FILTER (WHERE side = 'd') AS cd, count(*) FILTER (WHERE side = 'r') AS cr
  FROM g GROUP BY ALL
), s AS (
  SELECT draft_id,
    coalesce(sum(least(cd, cr)) FILTER (WHERE n = 1), 0) AS o1, coalesce(sum(cd) FILTER (WHERE n = 1), 0) AS d1,
    coalesce(sum(cr) FILTER (WHERE n = 1), 0) AS r1,
    coalesce(sum(least(cd, cr)) FILTER (WHERE n = 2), 0) AS o2, coalesce(sum(cd) FILTER (WHERE n = 2), 0) AS d2,
    coalesce(sum(cr) FILTER (WHERE n = 2), 0) AS r2
  FROM c GROUP BY draft_id
), q AS (
  SELECT p.draft_id, p.ref_id, p.model,
    CASE WHEN coalesce(d1, 0) > 0 THEN o1 / d1 ELSE 0.0 END AS r1_p,
    CASE WHEN coalesce(r1, 0) > 0 THEN o1 / r1 ELSE 0.0 END AS r1_r,
    CASE WHEN coalesce(d2, 0) > 0 THEN o2 / d2 ELSE 0.0 END AS r2_p,
    CASE WHEN coalesce(r2, 0) > 0 THEN o2 / r2 ELSE 0.0 END AS r2_r
  FROM p LEFT JOIN s USING (draft_id)
)
SELECT draft_id, ref_id, model,
  r1_p, r1_r, CASE WHEN r1_p + r1_r > 0 THEN 2 * r1_p * r1_r / (r1_p + r1_r) ELSE 0.0 END AS r1_f,
  r2_p, r2_r, CASE WHEN r2_p + r2_r > 0 THEN 2 * r2_p * r2_r / (r2_p + r2_r) ELSE 0.0 END AS r2_f
FROM q
"""

ROUGE_BY_MODEL_SQL = f"""
WITH a AS (
  SELECT s.model, r.lang, count(*) AS n, avg(s.r1_f) AS r1_f_mean, avg(s.r2_f) AS r2_f_mean
  FROM ({REPORT_ROUGE_SQL}) s JOIN report_refs r USING (ref_id) GROUP BY s.model, r.lang
)
SELECT *, row_number() OVER (PARTITION BY lang ORDER BY r2_f_mean DESC, model) = 1 AS best FROM a
"""
