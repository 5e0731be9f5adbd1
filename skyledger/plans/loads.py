"""The load jobs: backfill, forecast, daily, the scheduled run and catch-up.

Every load follows one plan:

1. stage readings from landed documents (failing documents are quarantined);
2. take each city key's latest coordinates from the batch and upsert them into
   the dimension (latest load wins);
3. keep the readings that may become facts (named, with a time, and for daily
   loads dated on the processing day), attach their city_id, collapse repeated
   fact keys to the earliest arrival, and drop keys already stored (first load
   wins);
4. check constraints of both results, publish the dimension, append the facts.

The new dimension is written once, as a snapshot that is published after the checks.
The new facts are first written to a staging folder of the store (a shared folder),
which cuts their lineage before the tables they were computed from change.
Parsed documents are cached for the length of one load, as they feed the
quarantine, the dimension and the facts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.ids import fact_id
from skyledger.operators.checks import check_load, day_bounds_micros, in_local_day
from skyledger.operators.flatten import (
    STAGED_SERIES_COLUMNS,
    parse_current_documents,
    current_readings,
    parse_series_documents,
    series_readings,
)
from skyledger.operators.merge import (
    dedup_fact_keys,
    fact_rows,
    latest_city_coords,
    lookup_city,
    new_facts_anti_join,
    stored_fact_keys,
    upsert_cities,
)
from skyledger.plans.store import WeatherStore, load_state_probe
from skyledger.tables import APPENDED_FACT_COLUMNS, CITIES_SCHEMA


@dataclass
class LoadResult:
    """What one load did: the appended facts and the published snapshot."""

    appended: DataFrame
    snapshot: str | None


def _cached(parsed: DataFrame) -> DataFrame:
    """Parsed documents without their raw text, cached for the length of one load."""
    return parsed.drop("raw_json").persist(StorageLevel.MEMORY_AND_DISK)


def _readings_without_time(readings: DataFrame) -> DataFrame:
    """Series readings that cannot become facts because their time is missing."""
    return readings.where(F.col("ts").isNull()).select(
        F.lit("series_docs").alias("source_table"), "doc_id", "pos", F.lit("ts_null").alias("reason")
    )


def _quarantine_documents(store: WeatherStore, parsed: DataFrame, table: str, load: str,
                          load_day: dt.date | Column | None = None, skip_reasons: Sequence[str] = ()) -> None:
    bad = parsed.where(F.col("reason").isNotNull())
    if skip_reasons:
        bad = bad.where(~F.col("reason").isin(*skip_reasons))
    rows = bad.withColumns({"source_table": F.lit(table), "pos": F.lit(None).cast("int")})
    store.quarantine(rows.dropDuplicates(["doc_id"]), load, load_day)


def stage_current(store: WeatherStore, current_docs: DataFrame) -> DataFrame:
    """Flatten current documents once, quarantine the failing ones and return the readings, written."""
    parsed = _cached(parse_current_documents(current_docs))
    try:
        _quarantine_documents(store, parsed, "current_docs", "stage_current")
        return store.stage(current_readings(parsed).dropDuplicates(["doc_id"]), f"readings-{uuid.uuid4().hex[:12]}")
    finally:
        parsed.unpersist()


def stage_history(store: WeatherStore, series_docs: DataFrame) -> DataFrame:
    """As `stage_current`, for backfill series; empty ones are skipped silently."""
    parsed = _cached(parse_series_documents(series_docs.where(F.col("kind") == "init")))
    try:
        _quarantine_documents(store, parsed, "series_docs", "stage_history", skip_reasons=("empty_series",))
        return store.stage(series_readings(parsed).select(*STAGED_SERIES_COLUMNS), f"readings-{uuid.uuid4().hex[:12]}")
    finally:
        parsed.unpersist()


def load_readings(
    store: WeatherStore,
    readings: DataFrame,
    *,
    source: str,
    kind: str,
    order: Sequence[str],
    fact_filter=None,
    stored_window: tuple[int, int] | None = None,
    publish_facts: bool = True,
    taken_ids: DataFrame | None = None,
) -> LoadResult:
    """Merge staged readings into the store (steps 2-4 of the module plan).

    `order` names the arrival-order columns: the latest reading per city sets its
    coordinates and the earliest reading per fact key wins.  `fact_filter` limits
    which readings may become facts (the dimension sees them all).  The first-load-wins
    check reads stored facts only of `stored_window` (epoch micros), by default the span
    of the batch's own times.
    With `publish_facts=False` the load stops after publishing the dimension.
    A new fact may not take a stored id (ids are 64-bit hashes of the natural key).
    `taken_ids` names the stored ids that this batch could meet; by default the `id`
    column of all stored facts is scanned.
    """
    stored_dim = store.read_cities()
    coords = latest_city_coords(readings, order)
    snapshot = store.write_cities(upsert_cities(stored_dim, coords))
    new_dim = store.spark.read.schema(CITIES_SCHEMA).parquet(snapshot)

    cands = readings.where(F.col("name").isNotNull() & F.col("ts").isNotNull())
    if fact_filter is not None:
        cands = cands.where(fact_filter)
    looked = lookup_city(cands, new_dim)
    firsts = dedup_fact_keys(looked, order)
    if stored_window is None:
        span = cands.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
        stored_window = (span["lo"] or 0, (span["hi"] or 0) + 1)
    stored = store.read_facts_between(*stored_window)
    fresh = new_facts_anti_join(firsts, stored_fact_keys(stored, new_dim, source, kind))
    new_facts = store.stage(fact_rows(fresh, source, kind), f"facts-{uuid.uuid4().hex[:12]}")

    check_load(new_dim, stored_dim, new_facts, store.read_facts() if taken_ids is None else taken_ids)
    store.publish_snapshot(snapshot)
    if publish_facts:
        store.append_facts(new_facts)
        appended = new_facts
    else:
        appended = new_facts.limit(0)
    return LoadResult(appended.select(*APPENDED_FACT_COLUMNS), snapshot)


def backfill_load(store: WeatherStore, series_docs: DataFrame, *, source: str = "bootstrap",
                  kind: str = "forecast", publish_facts: bool = True) -> LoadResult:
    """Load backfill (`init`) series into the store, with no date filter.

    Empty series are skipped silently; other failing documents and readings
    without a time are quarantined.
    """
    parsed = _cached(parse_series_documents(series_docs.where(F.col("kind") == "init")))
    _quarantine_documents(store, parsed, "series_docs", "backfill_load", skip_reasons=("empty_series",))
    readings = series_readings(parsed, forecast=False)
    store.quarantine(_readings_without_time(readings), "backfill_load")
    try:
        return load_readings(
            store, readings, source=source, kind=kind, order=["fetched_at", "doc_id", "pos"],
            publish_facts=publish_facts,
        )
    finally:
        parsed.unpersist()


def forecast_load(store: WeatherStore, series_docs: DataFrame, *, source: str = "openweather",
                  kind: str = "forecast") -> LoadResult:
    """Load forecast series as facts; the earliest issued forecast for each time wins."""
    parsed = _cached(parse_series_documents(series_docs.where(F.col("kind") == "forecast")))
    _quarantine_documents(store, parsed, "series_docs", "forecast_load", skip_reasons=("empty_series",))
    readings = series_readings(parsed, forecast=False)
    store.quarantine(_readings_without_time(readings), "forecast_load")
    try:
        return load_readings(store, readings, source=source, kind=kind, order=["fetched_at", "doc_id", "pos"])
    finally:
        parsed.unpersist()


def daily_load(store: WeatherStore, current_docs: DataFrame, as_of: dt.date, tz: str = "UTC",
               *, publish_facts: bool = True) -> LoadResult:
    """Load one processing day's current documents.

    The batch is the documents fetched on `as_of` in `tz`.  Every loadable one
    updates the dimension; only readings whose time falls on `as_of` become facts,
    so stale readings can move a city but add no fact.
    """
    batch = current_docs.where(in_local_day(F.col("fetched_at"), as_of, tz))
    parsed = _cached(parse_current_documents(batch))
    _quarantine_documents(store, parsed, "current_docs", "daily_load", as_of)
    readings = current_readings(parsed).dropDuplicates(["doc_id"])
    try:
        return _load_day(store, readings, as_of, tz, publish_facts=publish_facts)
    finally:
        parsed.unpersist()


def _load_day(store: WeatherStore, readings: DataFrame, as_of: dt.date, tz: str, **options) -> LoadResult:
    """Load the readings fetched on `as_of`; only those dated on it become facts."""
    return load_readings(
        store, readings, source="openweather", kind="current", order=["fetched_at", "doc_id"],
        fact_filter=in_local_day(F.col("ts"), as_of, tz), stored_window=day_bounds_micros(as_of, tz), **options,
    )


def _ids_met(store: WeatherStore, readings: DataFrame) -> DataFrame:
    """Ids that these current readings could take but that are stored, or that two keys share."""
    keys = readings.where(F.col("name").isNotNull() & F.col("ts").isNotNull()).select("name", "country", "ts").distinct()
    ids = keys.select(fact_id(F.col("name"), F.col("country"), F.col("ts"), F.lit("openweather"), F.lit("current")).alias("id"))
    stored = store.read_facts().select("id").join(ids, "id", "left_semi")
    return stored.union(ids.groupBy("id").count().where(F.col("count") > 1).select("id"))


def daily_run(store: WeatherStore, current_docs: DataFrame, series_docs: DataFrame,
              as_of: dt.date, tz: str = "UTC") -> dict[str, object]:
    """The scheduled entry point: create tables, backfill when empty, load the day."""
    created = store.create_tables()
    probe = load_state_probe(store)
    backfilled = None
    if probe["branch"] == "prepare_init_files":
        backfilled = backfill_load(store, series_docs)
    daily = daily_load(store, current_docs, as_of, tz)
    return {"created": created, "probe": probe, "backfill": backfilled, "daily": daily}


def catch_up_daily_loads(store: WeatherStore, current_docs: DataFrame, first: dt.date, last: dt.date,
                         tz: str = "UTC", after_load: Callable[[dt.date], None] | None = None) -> DataFrame:
    """Run the daily load for each day from `first` to `last`, in order, and `after_load` after each.

    Each day runs on the tables the previous day left.  The documents are parsed once for
    the whole range and staged by fetch day, and the stored ids are scanned once.  Returns
    every appended fact with `load_day`, the processing day that appended it.
    """
    run = uuid.uuid4().hex[:12]
    start, end = day_bounds_micros(first, tz)[0], day_bounds_micros(last, tz)[1]
    fetch_day = F.to_date(F.from_utc_timestamp("fetched_at", tz))
    batch = current_docs.where(
        (F.col("fetched_at") >= F.timestamp_micros(F.lit(start))) & (F.col("fetched_at") < F.timestamp_micros(F.lit(end))))
    parsed = _cached(parse_current_documents(batch))
    _quarantine_documents(store, parsed, "current_docs", "daily_load", fetch_day)
    readings = current_readings(parsed).dropDuplicates(["doc_id"]).withColumn("fetch_day", fetch_day)
    readings = store.stage(readings, f"readings-{run}", partition="fetch_day")
    parsed.unpersist()
    taken = store.stage(_ids_met(store, readings), f"ids-{run}")

    outs = []
    day = first
    while day <= last:
        of_day = readings.where(F.col("fetch_day") == F.lit(day)).drop("fetch_day")
        res = _load_day(store, of_day, day, tz, taken_ids=taken)
        outs.append(res.appended.withColumn("load_day", F.lit(day)))
        if after_load:
            after_load(day)
        day += dt.timedelta(days=1)
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def _fact_output_sql(readings_cte: str, order: str, source: str, kind: str, where: str = "TRUE") -> str:
    """DuckDB SQL of the facts a load appends, given a CTE body named `r` of readings."""
    from skyledger.functions.ids import key_id_sql
    from skyledger.operators.merge import _PAYLOAD_SQL

    fid = key_id_sql("fact", "name", "country", "CAST(epoch_us(ts) AS VARCHAR)", "source", "kind")
    return f"""
WITH r AS ({readings_cte}), firsts AS (
  SELECT name, country, ts, arg_min(x, ({order})) AS x
  FROM (SELECT *, struct_pack(temp := temp, feels_like := feels_like, humidity := humidity,
                              wind_speed := wind_speed, description := description) AS x FROM r)
  WHERE name IS NOT NULL AND ts IS NOT NULL AND {where}
  GROUP BY name, country, ts
), fresh AS (
  SELECT name, country, ts, '{source}' AS source, '{kind}' AS kind, x.temp AS temp, x.feels_like AS feels_like,
         x.humidity AS humidity, x.wind_speed AS wind_speed, x.description AS description
  FROM firsts f
  WHERE NOT EXISTS (
    SELECT 1 FROM weather_raw w JOIN cities c ON w.city_id = c.city_id
    WHERE w.source = '{source}' AND w.kind = '{kind}' AND w.ts = f.ts
      AND c.name = f.name AND c.country IS NOT DISTINCT FROM f.country
  )
)
SELECT name, country, ts, source, kind, {fid} AS id, {_PAYLOAD_SQL} AS payload FROM fresh
"""


def _reference_sql():
    from skyledger.operators.flatten import STAGE_CURRENT_SQL, STAGE_FORECASTS_SQL, STAGE_HISTORY_SQL

    daily = _fact_output_sql(
        f"SELECT * FROM ({STAGE_CURRENT_SQL}) WHERE timezone('UTC', fetched_at) >= TIMESTAMP '2026-04-15' "
        "AND timezone('UTC', fetched_at) < TIMESTAMP '2026-04-16'",
        "fetched_at, doc_id", "openweather", "current",
        "ts >= TIMESTAMP '2026-04-15' AND ts < TIMESTAMP '2026-04-16'",
    )
    backfill = _fact_output_sql(STAGE_HISTORY_SQL, "fetched_at, doc_id, pos", "bootstrap", "forecast")
    forecast = _fact_output_sql(
        f"SELECT *, issued_at AS fetched_at FROM ({STAGE_FORECASTS_SQL})",
        "fetched_at, doc_id, pos", "openweather", "forecast",
    )
    return daily, backfill, forecast


# Reference SQL (DuckDB dialect) of the facts appended by one daily load
# (processing day 2026-04-15, UTC), one backfill load and one forecast load on
# the stored tables.
DAILY_LOAD_SQL, BACKFILL_LOAD_SQL, FORECAST_LOAD_SQL = _reference_sql()


def _run_sql() -> dict[str, str]:
    from skyledger.functions.ids import key_id_sql
    from skyledger.operators.flatten import STAGE_CURRENT_SQL

    same_day = f"""SELECT * FROM ({STAGE_CURRENT_SQL})
      WHERE timezone('UTC', fetched_at) >= TIMESTAMP '2026-04-01' AND timezone('UTC', fetched_at) < TIMESTAMP '2026-05-01'"""
    streamed = _fact_output_sql(same_day, "fetched_at, doc_id", "openweather", "current",
                                "CAST(ts AS DATE) = CAST(timezone('UTC', fetched_at) AS DATE)")
    batch_keys = f"""
      SELECT DISTINCT name, country FROM ({STAGE_CURRENT_SQL})
      WHERE name IS NOT NULL AND timezone('UTC', fetched_at) >= TIMESTAMP '2026-04-15'
        AND timezone('UTC', fetched_at) < TIMESTAMP '2026-04-16'"""
    new_cities = f"""
      SELECT count(*) FROM ({batch_keys}) b
      WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.name = b.name AND c.country IS NOT DISTINCT FROM b.country)"""
    counts = f"""
      SELECT 'cities' AS table_name, (SELECT count(*) FROM cities) + ({new_cities}) AS n
      UNION ALL
      SELECT 'weather_raw', (SELECT count(*) FROM weather_raw) + (SELECT count(*) FROM ({DAILY_LOAD_SQL}))"""
    return {
        "catch_up": f"SELECT *, CAST(ts AS DATE) AS load_day FROM ({streamed})",
        "ingest": streamed,
        "daily_run": f"""
WITH d AS ({DAILY_LOAD_SQL}), k AS (SELECT name, country, min(city_id) AS city_id FROM cities GROUP BY ALL)
SELECT w.city_id, c.name, c.country, w.ts, w.source, w.kind, w.payload
FROM weather_raw w LEFT JOIN cities c USING (city_id)
UNION ALL
SELECT coalesce(k.city_id, {key_id_sql("city", "d.name", "d.country")}), d.name, d.country, d.ts, d.source,
       d.kind, d.payload
FROM d LEFT JOIN k ON d.name = k.name AND d.country IS NOT DISTINCT FROM k.country
""",
        "replay": f"SELECT table_name, n AS rows_after_first, n AS rows_after_second, false AS changed FROM ({counts})",
        "crash": f"SELECT table_name, n AS row_count, true AS equal_to_clean FROM ({counts})",
    }


_RUNS = _run_sql()
# Reference SQL (DuckDB dialect) for the multi-load jobs on the stored tables:
# day-by-day catch-up over April 2026 (and the streaming ingest, which must
# append the same facts), the scheduled run, and the replay and recovery checks
# of the 2026-04-15 daily load.
CATCH_UP_DAILY_LOADS_SQL = _RUNS["catch_up"]
INCREMENTAL_INGEST_SQL = _RUNS["ingest"]
DAILY_RUN_SQL = _RUNS["daily_run"]
REPLAY_DAILY_LOAD_SQL = _RUNS["replay"]
CRASH_RECOVERY_REPLAY_SQL = _RUNS["crash"]
