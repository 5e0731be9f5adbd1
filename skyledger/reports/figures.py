"""Find figures in report drafts that the day's readings don't support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_ws
from skyledger.operators.flatten import STAGE_CURRENT_SQL
from skyledger.operators.merge import first_per_key
from skyledger.reports.training import _WS

TOLERANCE = 1.0
NOISE = 1e-9  # what differently ordered sums may change in a mean

# A date is matched as a whole, so that its parts aren't taken for figures; group 1 is a number,
# with its sign only where the sign starts a word.
_DATE_OR_NUMBER = (
    r"(?U)(?<![0-9])[-\u2212]?[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"
    r"|((?:(?<!\S)[-\u2212])?[0-9]+(?:[.,][0-9]+)?)"
)


def stated_numbers(text: Column) -> Column:
    """The numbers in a text, in order and with repeats; dates are left out, NULL text has none."""
    found = F.filter(F.regexp_extract_all(text, F.lit(_DATE_OR_NUMBER), 1), lambda x: x != "")
    numbers = F.transform(found, lambda x: F.translate(x, ",\u2212", ".-").cast("double"))
    return F.coalesce(numbers, F.array().cast("array<double>"))


def _same_day(left: DataFrame, right: DataFrame) -> Column:
    return (left["city"] == right["city"]) & left["country"].eqNullSafe(right["country"]) & (left["day"] == right["day"])


def day_figures(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Per (city, country, day) of `days` the figures that a report of that UTC day may state.

    Of repeated readings of a city and time the earliest fetch counts. Missing figures are left out.
    """
    named = readings.where("name is not null and ts is not null").select(
        strip_ws(F.col("name")).alias("city"), "country", "ts", F.to_date("ts").alias("day"),
        "fetched_at", "doc_id", "temp", "humidity", "wind_speed")
    wanted = named.join(days, _same_day(named, days), "left_semi")
    once = first_per_key(wanted, ["city", "country", "ts"], ["fetched_at", "doc_id"])
    figures = F.array(F.min("temp"), F.max("temp"), F.avg("temp"), F.avg("humidity"), F.max("wind_speed"))
    return once.groupBy("city", "country", "day").agg(F.array_compact(figures).alias("figures"))


def check_report_facts(drafts: DataFrame, refs: DataFrame, readings: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per draft of a known reference: how many numbers it states, and those that no figure supports.

    A number is wrong if it is more than `tolerance` away from every figure of the reference's city
    and day. `wrong` is empty if all numbers hold, and NULL if the day has no figure to compare with.
    """
    subjects = refs.select("ref_id", strip_ws(F.col("city")).alias("city"), "country", "day")
    figures = day_figures(readings, subjects)
    known = subjects.join(figures, _same_day(subjects, figures), "left").select("ref_id", "figures")
    stated = drafts.select("draft_id", "ref_id", "model", stated_numbers(F.col("text")).alias("numbers"))
    wrong = F.filter("numbers", lambda n: F.forall("figures", lambda x: F.abs(n - x) > tolerance + NOISE))
    return stated.join(known, "ref_id").select(
        "draft_id", "ref_id", "model", F.size("numbers").alias("n_numbers"), F.when(F.size("figures") > 0, wrong).alias("wrong"))


# Reference SQL (DuckDB dialect) for drafts that use plain digits: its patterns can't look behind, so dates
# are blanked first and a sign counts when white space or the start of the text comes before it.
CHECK_REPORT_FACTS_SQL = f"""
WITH staged AS ({STAGE_CURRENT_SQL}), named AS (
  SELECT regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') AS city, * FROM staged WHERE name IS NOT NULL AND ts IS NOT NULL
), once AS (
  SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY city, country, ts ORDER BY fetched_at, doc_id) = 1
), days AS (
  SELECT city, country, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
         list_filter([min(temp), max(temp), avg(temp), avg(humidity), max(wind_speed)], lambda x: x IS NOT NULL) AS figures
  FROM once GROUP BY ALL
), stated AS (
  SELECT *, list_transform(
    regexp_extract_all(regexp_replace(coalesce(text, ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}', '_', 'g'), '(^|{_WS})?([-\u2212]?[0-9]+([.,][0-9]+)?)', 0),
    lambda x: CAST(replace(replace(CASE WHEN regexp_matches(x, '^{_WS}') OR starts_with(coalesce(text, ''), x) THEN trim(regexp_replace(x, '{_WS}', '', 'g'))
                                   ELSE ltrim(x, '-\u2212') END, ',', '.'), '\u2212', '-') AS DOUBLE)) AS numbers
  FROM report_drafts
)
SELECT d.draft_id, d.ref_id, d.model, len(numbers) AS n_numbers,
       CASE WHEN len(figures) > 0 THEN list_filter(numbers, lambda n: len(list_filter(figures, lambda x: abs(n - x) <= 1 + 1e-9)) = 0) END AS wrong
FROM stated d JOIN report_refs r USING (ref_id)
LEFT JOIN days ON regexp_replace(r.city, '^{_WS}+|{_WS}+$', '', 'g') = days.city AND r.country IS NOT DISTINCT FROM days.country AND r.day = days.day
"""
