"""Load the staging CSV files that earlier runs left, for example to rebuild a lost store.

`init*` files hold backfill readings, `today_<yyyyMMdd>*` files those of one day.  The result is
that of loading one file after the other, backfill first and then by day, but all files of a kind
take one load: lines keep their place (file, part, line), so the last line of a city sets its
coordinates and the first line of a fact key wins.

A file with any value that does not convert is refused as a whole, as half a file could leave
a city or a fact that no run ever had.  It goes to the quarantine and stops no other file.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.loads import load_readings
from skyledger.plans.store import WeatherStore
from skyledger.sources.staging_csv import read_staging_lines

PLACE = ["file", "part", "line"]
STAGING_FILE = re.compile(r"init|today_[0-9]{8}")


def _refuse(store: WeatherStore, lines: DataFrame, reason: str) -> None:
    """Quarantine lines by their file, with their position in the part they stand in."""
    store.quarantine(lines.select(
        F.concat_ws("/", "file", "part").alias("source_table"), F.lit(None).alias("doc_id"),
        F.col("at").alias("pos"), F.lit(reason).alias("reason")), "staging_load")


def load_staging_files(store: WeatherStore, folder: str) -> DataFrame:
    """Load every staging file in `folder` into the store and return the appended facts."""
    store.create_tables()
    files = [f"{folder.rstrip('/')}/{name}" for name in store.names_in(folder) if STAGING_FILE.match(name)]
    if not files:
        return store.read_facts().limit(0)
    lines = store.stage(read_staging_lines(store.spark, files), f"lines-{uuid.uuid4().hex[:12]}")
    starts = lines.groupBy("file", "part").agg(F.min("line").alias("start"))
    lines = lines.join(starts, ["file", "part"]).withColumn("at", F.col("line") - F.col("start")).drop("start")

    bad = lines.where(F.col("bad_line").isNotNull())
    _refuse(store, bad, "bad_value")
    good = lines.join(bad.select("file").distinct(), "file", "left_anti").drop("bad_line")
    history = good.where(F.col("file").startswith("init"))
    _refuse(store, history.where(F.col("ts").isNull()), "ts_null")
    backfill = load_readings(store, history, source="bootstrap", kind="forecast", order=PLACE)

    day = F.to_date(F.substring("file", 7, 8), "yyyyMMdd")
    daily = good.where(F.col("file").startswith("today_"))
    current = load_readings(
        store, daily, source="openweather", kind="current", order=PLACE, fact_filter=F.to_date("ts") == day)
    return backfill.appended.unionByName(current.appended)


# Reference SQL (DuckDB dialect): the store rebuilt from staging files that hold all backfill
# readings and, by fetch day, all current readings.
def _reference_sql() -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL, STAGE_HISTORY_SQL
    from skyledger.operators.merge import _PAYLOAD_SQL

    measures = "temp, feels_like, humidity, wind_speed, description"
    return f"""
WITH r AS (
  SELECT name, country, lat, lon, ts, {measures}, 'bootstrap' AS source, 'forecast' AS kind, true AS fact,
         (0, fetched_at, doc_id, pos) AS place FROM ({STAGE_HISTORY_SQL})
  UNION ALL
  SELECT name, country, lat, lon, ts, {measures}, 'openweather', 'current',
         CAST(ts AS DATE) = CAST(timezone('UTC', fetched_at) AS DATE), (1, fetched_at, doc_id, 0) FROM ({STAGE_CURRENT_SQL})
), c AS (
  SELECT name, country, arg_max(struct_pack(lat := lat, lon := lon), place) AS at FROM r WHERE name IS NOT NULL GROUP BY ALL
), f AS (
  SELECT * FROM r WHERE name IS NOT NULL AND ts IS NOT NULL AND fact
  QUALIFY row_number() OVER (PARTITION BY name, country, ts, source, kind ORDER BY place) = 1
)
SELECT f.name, f.country, c.at.lat AS lat, c.at.lon AS lon, ts, source, kind, {_PAYLOAD_SQL} AS payload
FROM f JOIN c ON f.name = c.name AND f.country IS NOT DISTINCT FROM c.country
"""


REBUILD_FROM_STAGING_CSV_SQL = _reference_sql()
