"""Correct temperature forecasts by what past forecasts and observations taught.

The further ahead a forecast looks, the less its departure from the usual temperature of the place
and time of day is worth. Learning gives two small tables: the usual temperature for each city and
three-hour block of the day, and for each lead day the share of the departure to keep. They are
stored, and correct any later forecast by two joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.forecasts import forecast_vs_observed
from skyledger.operators.merge import city_key_match

BLOCK_S = 3 * 3600
CAUTION = 50.0  # squared degrees of evidence that speak for the forecast before any is seen
DIGITS = 6  # decimals of what is learned, so that the order of rows doesn't show


def _block(ts: Column) -> Column:
    """Three-hour block of the UTC day around 0, 3, 6 ... 21 o'clock, as a number from 0 to 7."""
    return F.pmod(F.floor((F.unix_seconds(ts) + BLOCK_S // 2) / BLOCK_S), F.lit(86_400 // BLOCK_S)).cast("int")


def _lead_day(lead_hours: Column) -> Column:
    return F.floor(lead_hours / 24).cast("int")


@dataclass
class ForecastCorrection:
    """What past weather taught.

    `usual` has (name, country, block, usual_temp), `trust` has (lead_day, share).
    """

    usual: DataFrame
    trust: DataFrame

    @classmethod
    def learn(cls, forecasts: DataFrame, observations: DataFrame) -> ForecastCorrection:
        """Learn from staged forecasts and staged current readings; give only those known by then."""
        seen = observations.where("name is not null and ts is not null and temp is not null")
        usual = seen.groupBy("name", "country", _block(F.col("ts")).alias("block")).agg(F.round(F.avg("temp"), DIGITS).alias("usual_temp"))
        pairs = _with_usual(forecast_vs_observed(forecasts, observations), usual).where("usual_temp is not null")
        told, came = F.col("forecast_temp") - F.col("usual_temp"), F.col("observed_temp") - F.col("usual_temp")
        share = (F.sum(told * came) + CAUTION) / (F.sum(told * told) + CAUTION)
        trust = pairs.groupBy(_lead_day(F.col("lead_hours")).alias("lead_day")).agg(F.round(share, DIGITS).alias("share"))
        return cls(usual, trust.withColumn("share", F.least(F.greatest("share", F.lit(0.0)), F.lit(1.0))))

    def save(self, folder: str) -> None:
        """Write both tables into a new folder."""
        self.usual.write.parquet(f"{folder}/usual")
        self.trust.write.parquet(f"{folder}/trust")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ForecastCorrection:
        return cls(spark.read.parquet(f"{folder}/usual"), spark.read.parquet(f"{folder}/trust"))

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Staged forecast readings ahead of their issue, with `corrected_temp`.

        Readings without name, time or temperature are left out. Where nothing was learned about a
        city's time of day or a lead day, the forecast stays as issued.
        """
        ahead = forecasts.where("name is not null and ts is not null and temp is not null and lead_hours > 0").select(
            "doc_id", "pos", "name", "country", "ts", "temp", _lead_day(F.col("lead_hours")).alias("lead_day"))
        known = _with_usual(ahead, self.usual).join(self.trust, "lead_day", "left")
        corrected = F.col("usual_temp") + F.col("share") * (F.col("temp") - F.col("usual_temp"))
        return known.select("doc_id", "pos", "name", "country", "ts", "temp", F.coalesce(corrected, "temp").alias("corrected_temp"))


def _with_usual(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """Rows of (name, country, ts, ...) with the usual temperature there and then, NULL if unknown."""
    same = city_key_match(rows, usual) & (_block(rows["ts"]) == usual["block"])
    return rows.join(usual, same, "left").select(*[rows[c] for c in rows.columns], "usual_temp")
