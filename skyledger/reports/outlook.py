"""Weather reports for the coming days, written from each city's newest forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_ws
from skyledger.operators.flatten import _NUMBER, STAGE_FORECASTS_SQL, parse_series_documents, series_readings
from skyledger.operators.merge import first_per_key
from skyledger.reports.daily import day_statistics, written_reports
from skyledger.reports.training import _ONE_DECIMAL, _STRIP, _WS

MICROS = 1_000_000


def _local_day(micros: Column, offset_s: Column) -> Column:
    """Calendar date of a moment, in microseconds since the epoch, at an offset from UTC."""
    return F.to_date(F.timestamp_micros(micros + offset_s.cast("long") * MICROS))


def newest_forecasts(series_docs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The readings of each city's newest forecast issued by `as_of`, one for each time.

    A city is its name without surrounding white space, and its country. `offset_s` is the
    city's offset from UTC as the forecast states it, 0 if it states none. A document's
    readings travel as one row, so that choosing the newest document needs no join and is
    combined before the shuffle.
    """
    docs = series_docs.where((F.col("kind") == "forecast") & (F.col("fetched_at") <= F.lit(as_of)))
    offset = F.from_json("body.city", "timezone double").getField("timezone").try_cast("int")
    parsed = parse_series_documents(docs).withColumn("offset_s", F.coalesce(offset, F.lit(0)))
    readings = series_readings(parsed, forecast=True, keep=["offset_s"]).where("name is not null and ts is not null")
    whole = readings.withColumn("name", strip_ws(F.col("name"))).groupBy("doc_id", "fetched_at", "name", "country", "offset_s").agg(
        F.collect_list(F.struct("pos", "ts", "temp", "humidity", "wind_speed", "description")).alias("readings"))
    newest = first_per_key(whole, ["name", "country"], ["fetched_at", "doc_id"], latest=True)
    rows = newest.select("doc_id", "name", "country", "offset_s", F.inline("readings"))
    return first_per_key(rows, ["doc_id", "ts"], ["pos"])


def forecast_reports(series_docs: DataFrame, templates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One report per city, coming local day and language, from the city's newest forecast.

    Days are the city's own; the day of `as_of` itself is left out, and so are days without any
    temperature. The last day may be covered only in part.
    """
    moment = F.unix_micros(F.lit(as_of).cast("timestamp"))
    days = newest_forecasts(series_docs, as_of).withColumn("day", _local_day(F.unix_micros("ts"), F.col("offset_s")))
    coming = days.where(F.col("day") > _local_day(moment, F.col("offset_s")))
    stats = coming.groupBy("name", "country", "day", "doc_id").agg(
        F.count("*").alias("n_readings"),
        *day_statistics(F.col("temp"), F.col("humidity"), F.col("wind_speed"), F.col("description")))
    # Sums differ in their last bits with the order of rows; the mean's written decimal must not.
    stats = stats.where("tmin is not null").withColumn("tmean", F.round("tmean", 9))
    return written_reports(stats, templates, ["name", "country", "day", "doc_id", "n_readings"])


def _one(x: str) -> str:
    return f"coalesce({_ONE_DECIMAL.format(x=x)}, '-')"


# Reference SQL (DuckDB dialect) for reports as of noon UTC on 15 April 2026.
FORECAST_REPORTS_SQL = f"""
WITH fc AS ({STAGE_FORECASTS_SQL}), zones AS (
  SELECT doc_id, coalesce(CAST(any_value({_NUMBER.format(doc="raw_json", path="$.city.timezone")}) AS BIGINT), 0) AS shift
  FROM series_docs WHERE kind = 'forecast' AND json_valid(raw_json) GROUP BY doc_id
), named AS (
  SELECT fc.* EXCLUDE (name), regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS name, shift
  FROM fc JOIN zones USING (doc_id)
  WHERE name IS NOT NULL AND ts IS NOT NULL AND issued_at <= TIMESTAMPTZ '2026-04-15 12:00:00+00'
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY name, country ORDER BY issued_at DESC, doc_id DESC) AS age,
         row_number() OVER (PARTITION BY name, country, doc_id, ts ORDER BY pos) AS repeat
  FROM named
), r AS (
  SELECT *, CAST(make_timestamp(epoch_us(ts) + shift * 1000000) AS DATE) AS day, {_STRIP.format(x="description")} AS d
  FROM ranked WHERE age = 1 AND repeat = 1
), s AS (
  SELECT name, country, day, doc_id, count(*) AS n_readings, min(temp) AS tmin, max(temp) AS tmax, round(avg(temp), 9) AS tmean,
         avg(humidity) AS humidity, max(wind_speed) AS wind
  FROM r WHERE day > CAST(TIMESTAMP '2026-04-15 12:00:00' + to_seconds(shift) AS DATE)
  GROUP BY ALL HAVING min(temp) IS NOT NULL
), skies AS (
  SELECT doc_id, day, d FROM r WHERE d IS NOT NULL GROUP BY doc_id, day, d
  QUALIFY row_number() OVER (PARTITION BY doc_id, day ORDER BY count(*) DESC, d) = 1
)
SELECT s.*, k.d AS description, t.lang,
  replace(replace(replace(replace(replace(replace(replace(replace(t.template,
    '{{city}}', coalesce(nullif(s.name, ''), '-')),
    '{{day}}', strftime(s.day, '%Y-%m-%d')),
    '{{tmin}}', {_one("s.tmin")}),
    '{{tmax}}', {_one("s.tmax")}),
    '{{tmean}}', {_one("s.tmean")}),
    '{{humidity}}', coalesce(CAST(CAST(round(TRY_CAST(CAST(s.humidity AS VARCHAR) AS DECIMAL(38,17)), 0) AS DECIMAL(38,0)) AS VARCHAR), '-')),
    '{{wind}}', {_one("s.wind")}),
    '{{desc}}', coalesce(k.d, '-')) AS report
FROM s LEFT JOIN skies k USING (doc_id, day), report_templates t
"""
