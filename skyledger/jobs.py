"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs from `<tables_dir>/<name>.parquet`, runs one
library operation over all of their rows and returns a DataFrame.  Jobs that
write work on a fresh store attached to the given `cities` and `weather_raw`
tables (read as its base, never copied or written); new snapshots and appended
facts go to a new folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import analytics, checks, flatten, forecasts, merge, nearest, quality, reconcile, repair
from skyledger.operators.correction import ForecastCorrection
from skyledger.plans import loads
from skyledger.reports import compare, daily, figures, outlook, rouge, similar, training
from skyledger.plans.statistics import DailyStatistics
from skyledger.plans.store import WeatherStore
from skyledger.session import checkpoint_root, new_work_folder, use_utc
from skyledger.functions.ids import city_id as city_id_of
from skyledger.functions.ids import fact_id as fact_id_of
from skyledger.sources import fetch, landing, staging_csv
from skyledger.tables import read_table

CHECK_DAY = dt.date(2026, 4, 15)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def seeded_store(spark: SparkSession, tables_dir: str) -> WeatherStore:
    """A new store attached to the given dimension and fact tables (read, never written)."""
    use_utc(spark)
    checkpoint_root(spark)
    folder = tables_dir.rstrip("/")
    return WeatherStore(
        spark, new_work_folder(spark, "store"),
        base_cities=f"{folder}/cities.parquet", base_facts=f"{folder}/weather_raw.parquet",
    )


# -- staging -----------------------------------------------------------------

def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed document that cannot be loaded, with the first failed check."""
    return flatten.validate_documents(_t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs"))


def stage_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-weather documents flattened to one typed reading each; failing ones are quarantined."""
    store = WeatherStore(spark, new_work_folder(spark, "store"))
    return loads.stage_current(store, _t(spark, tables_dir, "current_docs"))


def stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill series flattened to one reading per list element; failing ones are quarantined."""
    store = WeatherStore(spark, new_work_folder(spark, "store"))
    return loads.stage_history(store, _t(spark, tables_dir, "series_docs"))


def stage_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast series flattened to one row per forecast reading, with issue time and lead."""
    return flatten.stage_forecasts(_t(spark, tables_dir, "series_docs"))


def staging_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged readings written as staging CSV and read back typed; nothing may change."""
    readings = flatten.stage_current(_t(spark, tables_dir, "current_docs"))
    folder = new_work_folder(spark, "staging-csv")
    staging_csv.write_staging_csv(readings, folder)
    return staging_csv.read_staging_csv(spark, folder)


# -- landing zone and fetch --------------------------------------------------

def scan_landing_folder(spark: SparkSession, tables_dir: str, folder: str = "archive/20260415",
                        kind: str = "forecast") -> DataFrame:
    """Landed documents of one kind directly inside one folder of the landing zone."""
    return landing.scan_landing_folder(
        _t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs"), folder, kind
    )


def request_plan(spark: SparkSession, tables_dir: str, lang: str = "en", units: str = "metric",
                 include_forecast: bool = True) -> DataFrame:
    """One current and one forecast request per distinct catalogue row."""
    return fetch.request_plan(_t(spark, tables_dir, "city_catalogue"), lang, units, include_forecast)


def _snapshot_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landed_documents(
        _t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs"),
        current_ok_only=True, series_kinds=("forecast",),
    )


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed document per city and kind, written as the latest snapshot."""
    snap = landing.latest_snapshot(_snapshot_docs(spark, tables_dir)).checkpoint()
    landing.write_latest_snapshot(snap, new_work_folder(spark, "latest"))
    return snap


def dated_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed document archived under its UTC fetch date and kind."""
    folder = new_work_folder(spark, "archive")
    entries = landing.archive_entries(_snapshot_docs(spark, tables_dir))
    landing.append_to_archive(spark, entries, folder)
    return landing.read_archive(spark, folder).select("ingest_date", "kind", "city", "doc_id", "path")


# -- keyed merges ------------------------------------------------------------

def distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct named city identities among the staged readings."""
    return merge.distinct_cities(flatten.stage_current(_t(spark, tables_dir, "current_docs")))


def _batch_dimension(spark: SparkSession, tables_dir: str, readings: DataFrame) -> DataFrame:
    coords = merge.latest_city_coords(readings, ["fetched_at", "doc_id"])
    return merge.upsert_cities(_t(spark, tables_dir, "cities"), coords)


def upsert_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after merging the readings' cities (latest coordinates win), as published."""
    readings = stage_current(spark, tables_dir)
    store = WeatherStore(spark, new_work_folder(spark, "store"))
    snapshot = store.publish_cities(_batch_dimension(spark, tables_dir, readings))
    return spark.read.parquet(snapshot)


def lookup_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named reading with the city_id of its city in the merged dimension."""
    readings = stage_current(spark, tables_dir)
    dim = _batch_dimension(spark, tables_dir, readings)
    return merge.lookup_city(readings, dim).select("doc_id", "city_id", "name", "country", "ts")


def build_payload(spark: SparkSession, tables_dir: str, source: str = "openweather",
                  kind: str = "current") -> DataFrame:
    """The stored payload and provenance tags of every reading with a time."""
    return merge.build_payload(flatten.stage_current(_t(spark, tables_dir, "current_docs")), source, kind)


def _first_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = stage_current(spark, tables_dir)
    dim = _batch_dimension(spark, tables_dir, readings)
    looked = merge.lookup_city(readings.where(F.col("ts").isNotNull()), dim)
    firsts = merge.dedup_fact_keys(looked.select("name", "country", "ts", "fetched_at", "doc_id"),
                                   ["fetched_at", "doc_id"])
    return firsts.select("name", "country", "ts", "doc_id")


def dedup_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate per fact key: the earliest fetch of each (city, ts)."""
    return _first_fact_keys(spark, tables_dir)


def new_facts_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact-key candidates that are not yet stored."""
    stored = merge.stored_fact_keys(
        _t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"), "openweather", "current"
    )
    return merge.new_facts_anti_join(_first_fact_keys(spark, tables_dir), stored)


def insert_new_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads every current reading (no date filter) and returns the appended facts."""
    store = seeded_store(spark, tables_dir)
    readings = flatten.stage_current(_t(spark, tables_dir, "current_docs"))
    return loads.load_readings(
        store, readings, source="openweather", kind="current", order=["fetched_at", "doc_id"]
    ).appended


def today_filter(spark: SparkSession, tables_dir: str, as_of: dt.date = CHECK_DAY, tz: str = "UTC") -> DataFrame:
    """Staged readings dated on the processing day in the chosen zone."""
    return checks.today_filter(flatten.stage_current(_t(spark, tables_dir, "current_docs")), as_of, tz)


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable 64-bit ids of every city key and fact key of the staged readings."""
    named = flatten.stage_current(_t(spark, tables_dir, "current_docs")).where(F.col("name").isNotNull())
    cities = named.select("name", "country").distinct().select(
        F.lit("city").alias("kind"), "name", "country", F.lit(None).cast("timestamp").alias("ts"),
        city_id_of(F.col("name"), F.col("country")).alias("id"),
    )
    facts = named.where(F.col("ts").isNotNull()).select("name", "country", "ts").distinct().select(
        F.lit("fact").alias("kind"), "name", "country", "ts",
        fact_id_of(F.col("name"), F.col("country"), F.col("ts"), F.lit("openweather"), F.lit("current")).alias("id"),
    )
    return cities.unionByName(facts)


def export_payload_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with their payload as JSON text."""
    f = _t(spark, tables_dir, "weather_raw")
    return f.select(
        "id", "city_id", "ts", "source", "kind",
        F.to_json("payload", {"ignoreNullFields": "false"}).alias("payload_json"),
    )


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the stored tables that break a declared constraint."""
    return checks.constraint_violations(_t(spark, tables_dir, "cities"), _t(spark, tables_dir, "weather_raw"))


# -- table lifecycle and loads ----------------------------------------------

def create_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates missing tables; reports each table's row count and whether it was created."""
    store = seeded_store(spark, tables_dir)
    created = store.create_tables()
    rows = [
        ("cities", store.read_cities().count(), created["cities"]),
        ("weather_raw", store.read_facts().count(), created["weather_raw"]),
    ]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, created boolean")


def load_state_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the first run must backfill: the fact table is missing or empty."""
    use_utc(spark)
    facts_path = f"{tables_dir.rstrip('/')}/weather_raw.parquet"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(facts_path)
    has_table = bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
    has_rows = has_table and not spark.read.parquet(facts_path).select("id").isEmpty()
    branch = "skip_init" if has_rows else "prepare_init_files"
    return spark.createDataFrame([(has_table, has_rows, branch)], "has_table boolean, has_rows boolean, branch string")


def backfill_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the backfill series (no date filter) and returns the appended facts."""
    store = seeded_store(spark, tables_dir)
    return loads.backfill_load(store, _t(spark, tables_dir, "series_docs")).appended


def forecast_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads forecast series (earliest issue wins) and returns the appended facts."""
    store = seeded_store(spark, tables_dir)
    return loads.forecast_load(store, _t(spark, tables_dir, "series_docs")).appended


def daily_load(spark: SparkSession, tables_dir: str, as_of: dt.date = CHECK_DAY, tz: str = "UTC") -> DataFrame:
    """Loads one processing day's current documents and returns the appended facts."""
    store = seeded_store(spark, tables_dir)
    return loads.daily_load(store, _t(spark, tables_dir, "current_docs"), as_of, tz).appended


def _facts_with_cities(store: WeatherStore) -> DataFrame:
    f = store.read_facts()
    c = store.read_cities().select("city_id", "name", "country")
    return f.join(c, "city_id", "left").select(
        "city_id", "name", "country", "ts", "source", "kind", "payload"
    )


def daily_run(spark: SparkSession, tables_dir: str, as_of: dt.date = CHECK_DAY, tz: str = "UTC") -> DataFrame:
    """The scheduled run (create, backfill when empty, daily load); returns the fact table after it."""
    store = seeded_store(spark, tables_dir)
    loads.daily_run(store, _t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs"), as_of, tz)
    return _facts_with_cities(store)


def _table_state(store: WeatherStore) -> dict[str, DataFrame]:
    return {"cities": store.read_cities(), "weather_raw": store.read_facts()}


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Multiset equality of two DataFrames (both directions of exceptAll)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def replay_daily_load(spark: SparkSession, tables_dir: str, as_of: dt.date = CHECK_DAY, tz: str = "UTC") -> DataFrame:
    """Runs the same daily load twice and reports that the second changed nothing."""
    store = seeded_store(spark, tables_dir)
    docs = _t(spark, tables_dir, "current_docs")
    loads.daily_load(store, docs, as_of, tz)
    first = {k: v.checkpoint() for k, v in _table_state(store).items()}
    loads.daily_load(store, docs, as_of, tz)
    second = _table_state(store)
    rows = [
        (name, first[name].count(), second[name].count(), not _same_rows(first[name], second[name]))
        for name in ("cities", "weather_raw")
    ]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint, changed boolean"
    )


def crash_recovery_replay(spark: SparkSession, tables_dir: str, as_of: dt.date = CHECK_DAY, tz: str = "UTC") -> DataFrame:
    """Stops a daily load after publishing the dimension, reruns it, compares with a clean run."""
    docs = _t(spark, tables_dir, "current_docs")
    clean = seeded_store(spark, tables_dir)
    loads.daily_load(clean, docs, as_of, tz)
    crashed = seeded_store(spark, tables_dir)
    loads.daily_load(crashed, docs, as_of, tz, publish_facts=False)
    loads.daily_load(crashed, docs, as_of, tz)
    a, b = _table_state(clean), _table_state(crashed)
    rows = [(name, b[name].count(), _same_rows(a[name], b[name])) for name in ("cities", "weather_raw")]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, equal_to_clean boolean")


def catch_up_daily_loads(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 4, 1),
                         last: dt.date = dt.date(2026, 4, 30), tz: str = "UTC") -> DataFrame:
    """Runs the daily load for every day of a range in order; returns every appended fact."""
    store = seeded_store(spark, tables_dir)
    return loads.catch_up_daily_loads(store, _t(spark, tables_dir, "current_docs"), first, last, tz)


def maintain_daily_statistics(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 4, 1),
                              last: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Catches up the daily loads with the stored daily statistics following each; returns the statistics."""
    store = seeded_store(spark, tables_dir)
    statistics = DailyStatistics(store)
    statistics.update()
    loads.catch_up_daily_loads(
        store, _t(spark, tables_dir, "current_docs"), first, last, after_load=lambda day: statistics.update([day]))
    return statistics.read()


def quarantine_report(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 4, 1),
                      last: dt.date = dt.date(2026, 4, 30), tz: str = "UTC") -> DataFrame:
    """What the backfill, forecast and daily loads refused, with the reason, from the store's quarantine."""
    store = seeded_store(spark, tables_dir)
    series = _t(spark, tables_dir, "series_docs")
    loads.backfill_load(store, series)
    loads.forecast_load(store, series)
    loads.catch_up_daily_loads(store, _t(spark, tables_dir, "current_docs"), first, last, tz)
    return store.read_quarantine()


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed reading traced to its stored fact, or to the cause why there is none."""
    current = _t(spark, tables_dir, "current_docs")
    series = _t(spark, tables_dir, "series_docs").where(F.col("kind") == "init")
    return reconcile.load_reconciliation(
        flatten.validate_documents(current, series), flatten.stage_current(current), flatten.stage_history(series),
        _t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"),
    )


def apply_reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the fact table with the values its source later corrected; returns the changed facts."""
    facts = _t(spark, tables_dir, "weather_raw")
    store = WeatherStore(spark, new_work_folder(spark, "store"))
    changed = reconcile.reading_corrections_to_apply(
        facts, _t(spark, tables_dir, "cities"), flatten.stage_current(_t(spark, tables_dir, "current_docs"))
    ).checkpoint()
    store.append_facts(reconcile.apply_corrections(facts, changed))
    return changed


# -- analytics over stored facts ---------------------------------------------

def hourly_city_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC hour of current readings: count, mean temperature and humidity, peak wind."""
    return analytics.hourly_city_means(_t(spark, tables_dir, "weather_raw"))


def rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean temperature per city and its trailing seven-calendar-day mean."""
    return analytics.rolling_7day_temperature(_t(spark, tables_dir, "weather_raw"))


def temperature_anomalies(spark: SparkSession, tables_dir: str, k: float = 2.0) -> DataFrame:
    """Stored readings at least k standard deviations from their city's mean."""
    return analytics.temperature_anomalies(_t(spark, tables_dir, "weather_raw"), k)


def top_hottest_cities_per_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k cities with the highest daily maximum temperature on each day."""
    return analytics.top_hottest_cities_per_day(_t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"), k)


def description_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings per country and normalised weather description."""
    return analytics.description_frequencies(_t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile temperature per city."""
    return analytics.approx_temperature_quantiles(_t(spark, tables_dir, "weather_raw"))


def approx_distinct_cities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting cities per country and day."""
    return analytics.approx_distinct_cities_by_country(
        _t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities")
    )


def city_climate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period climate summary per stored city."""
    return analytics.city_climate_summary(_t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"))


# -- forecasts ---------------------------------------------------------------

def forecast_vs_observed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast reading paired with the nearest observation within 30 minutes."""
    return forecasts.forecast_vs_observed(
        flatten.stage_forecasts(_t(spark, tables_dir, "series_docs")),
        flatten.stage_current(_t(spark, tables_dir, "current_docs")),
    )


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute and signed forecast error per lead day."""
    return forecasts.forecast_error_by_lead(forecast_vs_observed(spark, tables_dir))


def forecast_skill_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error (count, MAE, bias, worst miss) per city and lead day."""
    return forecasts.forecast_skill_by_city(forecast_vs_observed(spark, tables_dir))


def correct_forecasts(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Forecasts issued from `as_of` on, corrected by what was fetched before; the correction is stored."""
    current, series = _t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs")
    past = F.col("fetched_at") < F.lit(as_of)
    folder = new_work_folder(spark, "forecast-correction")
    ForecastCorrection.learn(flatten.stage_forecasts(series.where(past)), flatten.stage_current(current.where(past))).save(folder)
    return ForecastCorrection.load(spark, folder).correct(flatten.stage_forecasts(series.where(~past)))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the forecast for a city and target time changed across issues."""
    return forecasts.forecast_revisions(flatten.stage_forecasts(_t(spark, tables_dir, "series_docs")))


def latest_forecast_asof(spark: SparkSession, tables_dir: str,
                         as_of: dt.datetime = dt.datetime(2026, 4, 15, 12, 0, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Per city and future time, the latest forecast issued by a given moment."""
    issued = _t(spark, tables_dir, "series_docs").where(F.col("fetched_at") <= F.lit(as_of))
    return forecasts.latest_forecast_asof(flatten.stage_forecasts(issued), as_of)


# -- data quality ------------------------------------------------------------

def catalogue_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows that would fetch a city twice or under a mistyped name."""
    return quality.catalogue_issues(_t(spark, tables_dir, "city_catalogue"))


def response_name_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested cities whose responses carry another name."""
    return quality.response_name_mismatches(
        flatten.stage_current(_t(spark, tables_dir, "current_docs"), keep=("city",))
    )


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per day, city and HTTP status, with a sample message."""
    return quality.fetch_error_summary(_t(spark, tables_dir, "current_docs"))


def coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities seen at more than one coordinate pair within one fetch day."""
    return quality.coordinate_conflicts(flatten.stage_current(_t(spark, tables_dir, "current_docs")))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents delivered more than once."""
    return quality.duplicate_documents(_t(spark, tables_dir, "current_docs"), _t(spark, tables_dir, "series_docs"))


def match_cities_by_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored city nearest to each catalogue entry, whatever name it is stored under."""
    checkpoint_root(spark)
    return nearest.match_cities_by_place(_t(spark, tables_dir, "city_catalogue"), _t(spark, tables_dir, "cities"))


def stale_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings observed on a day before the day they were fetched."""
    return quality.stale_readings(flatten.stage_current(_t(spark, tables_dir, "current_docs")))


def reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations fetched repeatedly whose measurements changed."""
    return quality.reading_corrections(flatten.stage_current(_t(spark, tables_dir, "current_docs")))


def coverage_gaps(spark: SparkSession, tables_dir: str, first: dt.date = dt.date(2026, 4, 1),
                  last: dt.date = dt.date(2026, 4, 30)) -> DataFrame:
    """Catalogue cities and days of the live month without any reading."""
    return quality.coverage_gaps(
        _t(spark, tables_dir, "city_catalogue"),
        flatten.stage_current(_t(spark, tables_dir, "current_docs"), keep=("city",)),
        first, last,
    )


def schema_drift_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of landed JSON bodies, with document counts and first/last sighting."""
    c = _t(spark, tables_dir, "current_docs").select(
        F.lit("current_docs").alias("source_table"), F.lit("current").alias("kind"),
        "doc_id", "fetched_at", "raw_json",
    )
    s = _t(spark, tables_dir, "series_docs").select(
        F.lit("series_docs").alias("source_table"), "kind", "doc_id", "fetched_at", "raw_json"
    )
    return quality.schema_drift_keys(c.unionByName(s))


def field_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day and reading column, how often the column is NULL."""
    return quality.field_null_profile(flatten.stage_current(_t(spark, tables_dir, "current_docs")))


def null_country_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names stored as several NULL-country cities, with their facts."""
    return repair.null_country_duplicates(_t(spark, tables_dir, "cities"), _t(spark, tables_dir, "weather_raw"))


def merge_duplicate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds repeated cities into the lowest id and writes both tables; returns the repaired facts."""
    dim, facts = repair.merge_duplicate_cities(_t(spark, tables_dir, "cities"), _t(spark, tables_dir, "weather_raw"))
    store = WeatherStore(spark, new_work_folder(spark, "repaired"))
    store.publish_cities(dim)
    store.append_facts(facts)
    return store.read_facts()


# -- training data and reports -----------------------------------------------

def training_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled, one-line training input per stored fact."""
    return training.training_text(_t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"))


def dataset_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Train/validation/test split per city-day group, written partitioned by split."""
    split = training.dataset_split(training_text(spark, tables_dir), seed)
    folder = new_work_folder(spark, "dataset-split")
    split.write.partitionBy("split").parquet(folder)
    return spark.read.schema("id bigint, city_id bigint, day date, split string").parquet(folder)


def duplicate_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training inputs found in more than one city-day group."""
    return training.duplicate_training_texts(training_text(spark, tables_dir))


def daily_report(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """One templated daily report per city, day and language."""
    return daily.daily_report(
        _t(spark, tables_dir, "weather_raw"), _t(spark, tables_dir, "cities"),
        _t(spark, tables_dir, "report_templates"), tz,
    )


def forecast_reports(spark: SparkSession, tables_dir: str,
                     as_of: dt.datetime = dt.datetime(2026, 4, 15, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """A report per city, coming local day and language, from the newest forecast issued by `as_of`."""
    return outlook.forecast_reports(_t(spark, tables_dir, "series_docs"), _t(spark, tables_dir, "report_templates"), as_of)


def check_report_facts(spark: SparkSession, tables_dir: str, tolerance: float = figures.TOLERANCE) -> DataFrame:
    """The numbers of every report draft that the readings of its city and day don't support."""
    return figures.check_report_facts(
        _t(spark, tables_dir, "report_drafts"), _t(spark, tables_dir, "report_refs"),
        flatten.stage_current(_t(spark, tables_dir, "current_docs")), tolerance)


def clean_reference_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised reference reports, one per city, day and language."""
    return training.clean_reference_reports(_t(spark, tables_dir, "report_refs"))


def training_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city-day's joined inputs paired with its cleaned reference reports."""
    return training.training_pairs(
        training_text(spark, tables_dir), _t(spark, tables_dir, "cities"),
        clean_reference_reports(spark, tables_dir),
    )


def build_dataset(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The report model's training, validation and test rows, written partitioned by split."""
    rows = training.report_dataset(
        flatten.stage_current(_t(spark, tables_dir, "current_docs")), clean_reference_reports(spark, tables_dir), seed)
    folder = new_work_folder(spark, "report-dataset")
    rows.write.partitionBy("split").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def reports_from_similar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A draft for each city-day and language: the report of the most similar other day."""
    checkpoint_root(spark)
    return similar.reports_from_similar_days(
        flatten.stage_current(_t(spark, tables_dir, "current_docs")), clean_reference_reports(spark, tables_dir))


def report_rouge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROUGE-1 and ROUGE-2 precision, recall and F1 of every draft."""
    return rouge.report_rouge(_t(spark, tables_dir, "report_drafts"), _t(spark, tables_dir, "report_refs"))


def rouge_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean ROUGE per model and language, with the best model per language."""
    return rouge.rouge_by_model(report_rouge(spark, tables_dir), _t(spark, tables_dir, "report_refs"))


def compare_report_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and two models, the difference in ROUGE-L with its confidence interval."""
    scored = compare.scores(_t(spark, tables_dir, "report_drafts"), _t(spark, tables_dir, "report_refs"))
    return compare.compare_models(scored)
