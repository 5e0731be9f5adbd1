"""Forecast analytics: verification against observations, revisions, as-of views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import first_per_key

MATCH_SECONDS = 1800


def nearest_observation(forecasts: DataFrame, observations: DataFrame,
                        tolerance_s: int = MATCH_SECONDS) -> DataFrame:
    """Pair each forecast reading with the same city's observation nearest its time.

    A range join written as an equi-join: observations are keyed by
    (name, country, time bucket of width `tolerance_s`), each forecast probes the
    three buckets its window can touch, and the exact distance test follows.
    Observations are first reduced to one per (city, ts) (the lowest doc_id, the
    tie-break the match uses), so each forecast sees only a handful of candidates.
    Nearest wins; ties go to the earlier observation, then the lower doc_id.
    """
    obs = first_per_key(
        observations.select("name", "country", "ts", "temp", "doc_id"),
        ["name", "country", "ts"], ["doc_id"],
    )
    obs = obs.select(
        F.col("name").alias("o_name"), F.col("country").alias("o_country"),
        F.col("ts").alias("o_ts"), F.col("temp").alias("observed_temp"),
        F.col("doc_id").alias("obs_doc_id"),
        F.floor(F.unix_seconds("ts") / tolerance_s).alias("o_bucket"),
    )
    fc = forecasts.withColumn(
        "f_bucket", F.explode(F.sequence(
            F.floor(F.unix_seconds("ts") / tolerance_s) - 1,
            F.floor(F.unix_seconds("ts") / tolerance_s) + 1,
        ))
    )
    cond = (
        (fc["name"] == obs["o_name"])
        & fc["country"].eqNullSafe(obs["o_country"])
        & (fc["f_bucket"] == obs["o_bucket"])
    )
    delta = F.abs(F.unix_micros("o_ts") - F.unix_micros("ts"))
    pairs = fc.join(obs, cond).where(delta <= F.lit(tolerance_s * 1_000_000)).withColumn("_delta", delta)
    best = pairs.groupBy("doc_id", "pos").agg(
        F.min_by(
            F.struct("name", "country", "ts", "lead_hours", "temp", "observed_temp", "obs_doc_id"),
            F.struct("_delta", "o_ts", "obs_doc_id"),
        ).alias("m")
    )
    return best.select(
        "doc_id", "pos",
        F.col("m.name").alias("name"), F.col("m.country").alias("country"), F.col("m.ts").alias("ts"),
        F.col("m.lead_hours").alias("lead_hours"),
        F.col("m.temp").alias("forecast_temp"), F.col("m.observed_temp").alias("observed_temp"),
        F.col("m.obs_doc_id").alias("obs_doc_id"),
        (F.col("m.temp") - F.col("m.observed_temp")).alias("error"),
    )


def forecast_vs_observed(staged_forecasts: DataFrame, staged_current: DataFrame) -> DataFrame:
    """Forecast readings (positive lead) matched to observations within 30 minutes."""
    fc = staged_forecasts.where(
        F.col("name").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull()
        & (F.col("lead_hours") > 0)
    ).select("doc_id", "pos", "name", "country", "ts", "lead_hours", "temp")
    obs = staged_current.where(
        F.col("name").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull()
    )
    return nearest_observation(fc, obs)


def forecast_error_by_lead(matched: DataFrame) -> DataFrame:
    """Mean absolute and signed forecast error per whole lead day."""
    return matched.groupBy(F.floor(F.col("lead_hours") / 24).cast("int").alias("lead_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
    )


def forecast_skill_by_city(matched: DataFrame) -> DataFrame:
    """Forecast error per city and whole lead day, to find cities whose forecasts drift."""
    lead_day = F.floor(F.col("lead_hours") / 24).cast("int").alias("lead_day")
    return matched.groupBy("name", "country", lead_day).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("bias"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )


def forecast_revisions(staged_forecasts: DataFrame) -> DataFrame:
    """How the forecast for one city and target time changed across issues."""
    r = staged_forecasts.where(F.col("name").isNotNull() & F.col("ts").isNotNull() & F.col("temp").isNotNull())
    order = F.struct("issued_at", "doc_id", "pos")
    agg = r.groupBy("name", "country", "ts").agg(
        F.count_distinct("issued_at").alias("n_issues"),
        F.min_by("temp", order).alias("first_temp"),
        F.max_by("temp", order).alias("last_temp"),
        (F.max("temp") - F.min("temp")).alias("spread"),
    )
    return agg.where(F.col("n_issues") >= 2)


def latest_forecast_asof(staged_forecasts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per city and future target time, the latest forecast issued by `as_of`."""
    micros = int((as_of - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    cut = F.timestamp_micros(F.lit(micros))
    r = staged_forecasts.where(
        F.col("name").isNotNull() & F.col("ts").isNotNull()
        & (F.col("issued_at") <= cut) & (F.col("ts") > cut)
    ).select("name", "country", "ts", "issued_at", "doc_id", "pos", "temp", "description")
    latest = first_per_key(r, ["name", "country", "ts"], ["issued_at", "doc_id", "pos"], latest=True)
    return latest.select("name", "country", "ts", "issued_at", "doc_id", "temp", "description")


def _on_staged_forecasts(sql: str) -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL, STAGE_FORECASTS_SQL

    return (f"WITH staged AS ({STAGE_CURRENT_SQL}), fc AS ({STAGE_FORECASTS_SQL})\n"
            f"SELECT * FROM (\n{sql}\n)")


# Reference SQL (DuckDB dialect) for the forecast analytics.
FORECAST_VS_OBSERVED_SQL = _on_staged_forecasts("""
SELECT f.doc_id, f.pos, any_value(f.name) AS name, any_value(f.country) AS country, any_value(f.ts) AS ts,
       any_value(f.lead_hours) AS lead_hours, any_value(f.temp) AS forecast_temp,
       arg_min(o.temp, (abs(epoch_us(o.ts) - epoch_us(f.ts)), o.ts, o.doc_id)) AS observed_temp,
       arg_min(o.doc_id, (abs(epoch_us(o.ts) - epoch_us(f.ts)), o.ts, o.doc_id)) AS obs_doc_id,
       any_value(f.temp) - arg_min(o.temp, (abs(epoch_us(o.ts) - epoch_us(f.ts)), o.ts, o.doc_id)) AS error
FROM fc f JOIN staged o
  ON f.name = o.name AND f.country IS NOT DISTINCT FROM o.country
 AND abs(epoch_us(o.ts) - epoch_us(f.ts)) <= 1800000000
WHERE f.name IS NOT NULL AND f.ts IS NOT NULL AND f.temp IS NOT NULL AND f.lead_hours > 0
  AND o.ts IS NOT NULL AND o.temp IS NOT NULL
GROUP BY f.doc_id, f.pos
""")

FORECAST_ERROR_BY_LEAD_SQL = f"""
SELECT CAST(floor(lead_hours / 24) AS INTEGER) AS lead_day, count(*) AS n,
       avg(abs(error)) AS mae, avg(error) AS bias
FROM ({FORECAST_VS_OBSERVED_SQL}) GROUP BY 1
"""

FORECAST_SKILL_BY_CITY_SQL = f"""
SELECT name, country, CAST(floor(lead_hours / 24) AS INTEGER) AS lead_day, count(*) AS n,
       avg(abs(error)) AS mae, avg(error) AS bias, max(abs(error)) AS max_abs_error
FROM ({FORECAST_VS_OBSERVED_SQL}) GROUP BY 1, 2, 3
"""

FORECAST_REVISIONS_SQL = _on_staged_forecasts("""
SELECT name, country, ts, count(DISTINCT issued_at) AS n_issues,
       arg_min(temp, (issued_at, doc_id, pos)) AS first_temp,
       arg_max(temp, (issued_at, doc_id, pos)) AS last_temp,
       max(temp) - min(temp) AS spread
FROM fc WHERE name IS NOT NULL AND ts IS NOT NULL AND temp IS NOT NULL
GROUP BY name, country, ts HAVING count(DISTINCT issued_at) >= 2
""")

LATEST_FORECAST_ASOF_SQL = _on_staged_forecasts("""
SELECT name, country, ts,
       arg_max(issued_at, (issued_at, doc_id, pos)) AS issued_at,
       arg_max(doc_id, (issued_at, doc_id, pos)) AS doc_id,
       arg_max_null(temp, (issued_at, doc_id, pos)) AS temp,
       arg_max_null(description, (issued_at, doc_id, pos)) AS description
FROM fc
WHERE name IS NOT NULL AND ts IS NOT NULL
  AND issued_at <= TIMESTAMPTZ '2026-04-15 12:00:00+00' AND ts > TIMESTAMP '2026-04-15 12:00:00'
GROUP BY name, country, ts
""")
