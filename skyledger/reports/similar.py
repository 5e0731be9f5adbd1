"""Draft reports from the human-written report of the day whose weather was most similar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_ws
from skyledger.llm.staging import staged
from skyledger.operators.merge import first_per_key
from skyledger.operators.nearest import nearest

CITY_DAY = ["city", "country", "day"]
FIGURES = ["tmin", "tmax", "tmean", "humidity", "wind"]


def city_days(readings: DataFrame) -> DataFrame:
    """Five figures of each city's weather per UTC day; days that lack one are left out.

    A city is its name without surrounding white space, and its country.  Of repeated
    readings of a city and time the earliest fetch counts.
    """
    named = readings.where(F.col("name").isNotNull() & F.col("ts").isNotNull()).select(
        strip_ws(F.col("name")).alias("city"), "country", "ts", "fetched_at", "doc_id", "temp", "humidity", "wind_speed")
    firsts = first_per_key(named, ["city", "country", "ts"], ["fetched_at", "doc_id"])
    return firsts.groupBy("city", "country", F.to_date("ts").alias("day")).agg(
        F.min("temp").alias("tmin"), F.max("temp").alias("tmax"), F.avg("temp").alias("tmean"),
        F.avg("humidity").alias("humidity"), F.max("wind_speed").alias("wind")).na.drop(subset=FIGURES)


def scaled(days: DataFrame) -> DataFrame:
    """City-days with `at`: their figures, each divided by its standard deviation over all days."""
    spread = days.agg(*[F.stddev_pop(f).alias(f) for f in FIGURES]).first()
    figures = [F.col(f) / F.lit(spread[f]) for f in FIGURES if spread[f]]
    return days.select(*CITY_DAY, F.array(*(figures or [F.lit(0.0)])).alias("at"))


def reports_from_similar_days(readings: DataFrame, cleaned_refs: DataFrame) -> DataFrame:
    """For each city-day and language, the report of the most similar other city-day, under this city's name.

    `distance` tells how alike the weather was.  A city-day never gets its own reports.
    """
    spark = readings.sparkSession
    days = scaled(staged(spark, city_days(readings), "city-days")).withColumn("city_day", F.struct(*CITY_DAY))
    refs = cleaned_refs.select(
        F.col("ref_id").alias("id"), strip_ws(F.col("city")).alias("r_city"), F.col("country").alias("r_country"),
        F.col("day").alias("r_day"), "lang", "text")

    def written_for(day: DataFrame, ref: DataFrame) -> Column:
        return (day["city"] == ref["r_city"]) & day["country"].eqNullSafe(ref["r_country"]) & (day["day"] == ref["r_day"])

    sources = staged(spark, refs.join(days, written_for(days, refs)).select("id", "at", "lang", "city_day", "r_city", "text"), "sources")
    languages = sources.select("lang").distinct()
    dims = len((days.select("at").first() or [[0.0]])[0])
    found = nearest(days.join(F.broadcast(languages)), sources, [*CITY_DAY, "lang"], dims, same=["lang"], apart="city_day")
    return found.join(sources.select("id", "r_city", "text"), "id").select(
        F.col("city").alias("name"), "country", "day", "lang", F.col("id").alias("ref_id"), "distance",
        F.replace("text", "r_city", "city").alias("report"))
