"""Daily weather statistics per city that follow the fact table without recomputing it.

For each data file of the fact table the store keeps partial aggregates by city, day and description:
counts, sums, extremes and a sketch of the temperatures.  They merge to the statistics of any
set of files.  An update adds the partials of files that have none yet, and reading merges those whose
file is still part of the table.  So a load costs what its own dates hold, a repeated or
interrupted update counts nothing twice, and dates that a compaction or correction rewrote are counted
from their new files.

Layout under the store's root: `daily_statistics/update=<n>/`, read once its `_SUCCESS` marker is there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import strip_to_null
from skyledger.plans.store import WeatherStore

SKETCH_SIZE = 1000  # rank error below 0.4 %; smaller groups are kept exactly
PARTIALS_SCHEMA = (
    "data_file string, city_id bigint, day date, description string, n bigint, temps bigint, temp_sum double, "
    "temp_min double, temp_max double, temp_sketch binary, humidities bigint, humidity_sum bigint, wind_max double"
)


def partial_statistics(facts: DataFrame) -> DataFrame:
    """Mergeable aggregates of facts (with their `data_file`) by file, city, UTC day and description."""
    temp, humidity = F.col("payload.main.temp"), F.col("payload.main.humidity")
    return facts.groupBy(
        "data_file", "city_id", F.to_date("ts").alias("day"),
        strip_to_null(F.get("payload.weather", F.lit(0))["description"]).alias("description"),
    ).agg(
        F.count("*").alias("n"), F.count(temp).alias("temps"), F.sum(temp).alias("temp_sum"),
        F.min(temp).alias("temp_min"), F.max(temp).alias("temp_max"),
        F.kll_sketch_agg_double(temp, SKETCH_SIZE).alias("temp_sketch"),
        F.count(humidity).alias("humidities"), F.sum(humidity).alias("humidity_sum"), F.max("payload.wind.speed").alias("wind_max"))


def merged_statistics(partials: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per city name, country and day; the facts of every id of a repeated city count."""
    of_city = partials.join(cities.select("city_id", "name", "country"), "city_id")
    merged = [
        F.sum("n").alias("n"), F.sum("temps").alias("temps"), F.sum("temp_sum").alias("temp_sum"), F.min("temp_min").alias("temp_min"),
        F.max("temp_max").alias("temp_max"), F.kll_merge_agg_double("temp_sketch", SKETCH_SIZE).alias("temp_sketch"),
        F.sum("humidities").alias("humidities"), F.sum("humidity_sum").alias("humidity_sum"), F.max("wind_max").alias("wind_max"),
    ]
    described = of_city.groupBy("name", "country", "day", "description").agg(*merged)
    # The commonest description; of equally common ones the first by code point.
    rank = F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("less"), "description"))
    days = described.groupBy("name", "country", "day").agg(*merged, F.min(rank).alias("top"))
    return days.select(
        "name", "country", "day", "n", "temp_min", "temp_max",
        F.when(F.col("temps") > 0, F.col("temp_sum") / F.col("temps")).alias("temp_mean"),
        F.when(F.col("humidities") > 0, F.col("humidity_sum") / F.col("humidities")).alias("humidity_mean"),
        "wind_max", F.col("top.description").alias("top_description"),
        F.when(F.col("temps") > 0, F.kll_sketch_get_quantile_double("temp_sketch", F.lit(0.5))).alias("temp_median"))


class DailyStatistics:
    """The statistics kept beside a store's tables."""

    def __init__(self, store: WeatherStore):
        self.store = store
        self.folder = f"{store.root}/daily_statistics"

    def _partials(self) -> DataFrame:
        store = self.store
        names = store.names_in(self.folder) if store._exists(self.folder) else []
        done = [f"{self.folder}/{n}" for n in names if store._exists(f"{self.folder}/{n}/_SUCCESS")]
        reader = store.spark.read.schema(PARTIALS_SCHEMA)
        return reader.parquet(*done) if done else store.spark.createDataFrame([], PARTIALS_SCHEMA)

    def update(self, days: list[dt.date] | None = None) -> None:
        """Take in what is new in the fact table, or only in the dates `days`, which a load touched."""
        self.store.create_tables()
        facts = self.store.all_facts_with_files() if days is None else self.store.facts_with_files(days)
        fresh = facts.join(self._partials().select("data_file").distinct(), "data_file", "left_anti")
        partial_statistics(fresh).write.parquet(f"{self.folder}/update={uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """The statistics of all files taken in so far that still belong to the fact table."""
        live = self.store.all_facts_with_files().select("data_file").distinct()
        return merged_statistics(self._partials().join(live, "data_file", "left_semi"), self.store.read_cities())


def daily_statistics_sql(first: str = "2026-04-01", last: str = "2026-04-30") -> str:
    """Reference SQL (DuckDB dialect) of the statistics, without the median, after the daily loads of these days."""
    from skyledger.plans.loads import CATCH_UP_DAILY_LOADS_SQL

    return f"""
WITH f AS (
  SELECT c.name, c.country, CAST(timezone('UTC', w.ts) AS DATE) AS day, w.payload FROM weather_raw w JOIN cities c USING (city_id)
  UNION ALL
  SELECT name, country, load_day, payload FROM ({CATCH_UP_DAILY_LOADS_SQL})
  WHERE load_day BETWEEN DATE '{first}' AND DATE '{last}'
), d AS (
  SELECT *, nullif(regexp_replace(payload.weather[1].description, '^\\s+|\\s+$', '', 'g'), '') AS description FROM f
), top AS (
  SELECT name, country, day, description FROM d WHERE description IS NOT NULL GROUP BY name, country, day, description
  QUALIFY row_number() OVER (PARTITION BY name, country, day ORDER BY count(*) DESC, description) = 1
), a AS (
  SELECT name, country, day, count(*) AS n, min(payload.main.temp) AS temp_min, max(payload.main.temp) AS temp_max,
         avg(payload.main.temp) AS temp_mean, avg(payload.main.humidity) AS humidity_mean, max(payload.wind.speed) AS wind_max
  FROM f GROUP BY ALL
)
SELECT a.*, top.description AS top_description
FROM a LEFT JOIN top ON a.name = top.name AND a.country IS NOT DISTINCT FROM top.country AND a.day = top.day
"""
