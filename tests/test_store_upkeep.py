"""The scheduled fetch, the quarantine, compaction and corrections.  All documents are made up for the tests."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from skyledger.operators import reconcile
from skyledger.operators.checks import ConstraintError
from skyledger.plans.loads import catch_up_daily_loads, daily_load
from skyledger.plans.scheduled import fetch_and_load
from skyledger.plans.store import WeatherStore
from skyledger.reports import training
from skyledger.sources import fetch, landing
from skyledger.tables import CURRENT_DOCS_SCHEMA, FACTS_SCHEMA

TODAY = dt.datetime.now(dt.timezone.utc).date()


def answer(kind, query):
    if "lat=7" in query:
        raise TimeoutError
    if "lat=8" in query:
        return 404, "{}"
    body = {"name": "Alpha", "dt": int(dt.datetime.now(dt.timezone.utc).timestamp()), "main": {"temp": 3.5}}
    return 200, json.dumps(body)


def service(plan):
    return fetch.collect_documents(plan, answer, partitions=2, raise_on_error=False)


def empty_store(spark, root):
    store = WeatherStore(spark, str(root))
    store.create_tables()
    return store


def test_fetched_reading_becomes_a_fact_and_failures_are_quarantined(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TEST_WEATHER_KEY", "made-up")
    store = empty_store(spark, tmp_path / "store")
    catalogue = spark.createDataFrame([("Alpha", 1.0, 1.0), ("Beta", 7.0, 1.0), ("Gamma", 8.0, 1.0)],
                                      "name string, lat double, lon double")
    fetch_and_load(store, catalogue, service, str(tmp_path / "archive"), TODAY, key_env="TEST_WEATHER_KEY")
    assert [(r["kind"], r["payload"]["main"]["temp"]) for r in store.read_facts().collect()] == [("current", 3.5)]
    reasons = sorted(r["reason"] for r in store.read_quarantine().collect())
    assert reasons == ["fetch_failed", "fetch_failed", "http_error"]
    landed = landing.read_archive(spark, str(tmp_path / "archive")).groupBy("kind", "http_status").count().collect()
    assert sorted(map(tuple, landed)) == [("current", 200, 1), ("current", 404, 1), ("forecast", 200, 1), ("forecast", 404, 1)]


def test_missing_key_stops_before_any_request(spark, tmp_path):
    with pytest.raises(RuntimeError, match="NO_SUCH_KEY"):
        fetch_and_load(None, None, None, str(tmp_path), TODAY, key_env="NO_SUCH_KEY")


def test_repeated_load_refuses_each_document_once(spark, tmp_path):
    store = empty_store(spark, tmp_path / "store")
    day = dt.datetime(2026, 4, 2, 5)
    docs = spark.createDataFrame([(1, "a", "A", day, 200, "{"), (2, "b", "B", day, 500, "{}")], CURRENT_DOCS_SCHEMA)
    for _ in range(2):
        daily_load(store, docs, day.date())
    assert sorted(map(tuple, store.read_quarantine().collect())) == [
        ("daily_load", day.date(), "current_docs", 1, None, "malformed"),
        ("daily_load", day.date(), "current_docs", 2, None, "http_error"),
    ]


def facts(spark, ids):
    rows = [(i, 1, dt.datetime(2026, 4, 1 + i % 3, 1), None, "current", (i, None, None, None)) for i in ids]
    return spark.createDataFrame(rows, FACTS_SCHEMA)


def test_compaction_keeps_rows_and_allows_later_loads(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    for start in range(0, 30, 10):
        store.append_facts(facts(spark, range(start, start + 10)))
    assert store.compact_facts() == 3 and store.compact_facts() == 0
    files = store.facts_with_files().groupBy("data_file").agg(F.count_distinct(F.to_date("ts"))).collect()
    assert len(files) == 3 and all(r[1] == 1 for r in files)
    store.append_facts(facts(spark, [30]))
    assert sorted(r["id"] for r in store.read_facts().collect()) == list(range(31))
    assert store.compact_facts() == 1
    # A compaction that stopped before it was listed is not read.
    facts(spark, [0]).withColumn("ts_date", F.to_date("ts")).write.partitionBy("ts_date").parquet(
        f"{store.facts_path}/segment=99")
    assert sorted(r["id"] for r in store.read_facts().collect()) == list(range(31))


def test_unused_files_are_listed_and_not_needed(spark, tmp_path):
    """Deleting everything that is listed changes nothing that readers see."""
    store = empty_store(spark, tmp_path)
    for start in range(0, 30, 10):
        store.publish_cities(store.read_cities())
        store.append_facts(facts(spark, range(start, start + 10)))
    store.stage(store.read_facts(), "left-behind")
    store.compact_facts()
    store.append_facts(facts(spark, [30]))
    store.write_cities(store.read_cities())
    facts(spark, [0]).withColumn("ts_date", F.to_date("ts")).write.partitionBy("ts_date").parquet(f"{store.facts_path}/segment=99")
    assert store.unused_files().isEmpty()
    unused = store.unused_files(dt.timedelta(0)).collect()
    reasons = [r["reason"] for r in unused]
    assert {r: reasons.count(r) for r in reasons if r != "stopped rewriting"} == {
        "superseded snapshot": 3, "stopped load": 1, "staged rows": 1, "rewritten date": 3}
    for row in unused:
        shutil.rmtree(row["path"].removeprefix("file:"), ignore_errors=True)
    assert sorted(r["id"] for r in store.read_facts().collect()) == list(range(31)) and store.read_cities().count() == 0
    assert not any(r["reason"] != "stopped rewriting" for r in store.unused_files(dt.timedelta(0)).collect())


def test_corrections_take_the_latest_value_of_each_measure(spark):
    ts = dt.datetime(2026, 4, 1, 1)
    cities = spark.createDataFrame([(1, "A", None), (2, "A", None), (3, "B", "ZZ")], "city_id long, name string, country string")
    old = (9, None, (1.0,), [("fog",), ("rain",)])
    stored = spark.createDataFrame(
        [(i, i, ts, "openweather", "current", old) for i in (1, 2, 3)] + [(4, 1, ts, "bootstrap", "forecast", old)], FACTS_SCHEMA)
    readings = spark.createDataFrame(
        [("A", None, ts, ts, 1, 5.0, None, 40, 2.0, "mist"), ("A", None, ts, ts, 2, 6.0, None, None, None, None),
         ("B", "ZZ", ts, ts, 3, None, None, None, 1.0, "fog")],
        "name string, country string, ts timestamp, fetched_at timestamp, doc_id long, temp double, "
        "feels_like double, humidity int, wind_speed double, description string")
    changes = reconcile.reading_corrections_to_apply(stored, cities, readings)
    got = {r["id"]: r["payload"].asDict(True) for r in changes.collect()}
    new = {"dt": 9, "main": {"temp": 6.0, "feels_like": None, "humidity": 40}, "wind": {"speed": 2.0},
           "weather": [{"description": "mist"}, {"description": "rain"}]}
    assert got == {1: new, 2: new}
    corrected = reconcile.apply_corrections(stored, changes)
    assert corrected.count() == 4
    assert reconcile.reading_corrections_to_apply(corrected, cities, readings).isEmpty()


def test_report_dataset_joins_a_city_day_in_time_order(spark):
    def at(hour):
        return dt.datetime(2026, 4, 1, hour)

    readings = spark.createDataFrame(
        [(" A ", None, at(2), at(3), 1, 2.0), ("A", None, at(1), at(3), 2, 1.0), ("A", None, at(1), at(4), 3, 9.0),
         ("A", "ZZ", at(1), at(4), 4, 8.0)],
        "name string, country string, ts timestamp, fetched_at timestamp, doc_id long, temp double",
    ).selectExpr("*", "null feels_like", "null humidity", "null wind_speed", "null description")
    refs = spark.createDataFrame([(1, "A", None, at(0).date(), "en", "x"), (2, "A", None, at(0).date(), "de", "y"),
                                  (3, "C", None, at(0).date(), "en", "z")],
                                 "ref_id long, city string, country string, day date, lang string, text string")
    rows = {r["ref_id"]: r for r in training.report_dataset(readings, refs).collect()}
    assert set(rows) == {1, 2} and rows[1]["split"] == rows[2]["split"]
    assert rows[1]["input"] == ("city: A; time: 2026-04-01 01:00 UTC; temp: 1.0 C\n"
                                "city: A; time: 2026-04-01 02:00 UTC; temp: 2.0 C")


def april_documents(spark):
    """Three days of one moving city: a stale reading, a repeated time, a broken body and a copy."""
    def doc(n, day, hour, observed, lat):
        body = {"name": "Alpha", "coord": {"lat": lat, "lon": 2.0}, "main": {"temp": float(n)},
                "dt": int(dt.datetime(2026, 4, *observed, tzinfo=dt.timezone.utc).timestamp())}
        return (n, f"f{n}", "Alpha", dt.datetime(2026, 4, day, hour), 200, json.dumps(body))

    rows = [doc(1, 1, 5, (1, 5), 1.0), doc(2, 1, 6, (1, 5), 1.5), doc(3, 2, 5, (1, 9), 2.0), doc(4, 3, 5, (3, 4), 3.0)]
    broken = (5, "f5", "Alpha", dt.datetime(2026, 4, 2, 7), 200, "{")
    return spark.createDataFrame([*rows, rows[0], broken], CURRENT_DOCS_SCHEMA)


def test_catching_up_equals_daily_loads_in_order(spark, tmp_path):
    docs, days = april_documents(spark), [dt.date(2026, 4, d) for d in (1, 2, 3)]
    daily, range_ = empty_store(spark, tmp_path / "daily"), empty_store(spark, tmp_path / "range")
    for day in days:
        daily_load(daily, docs, day)
    appended = catch_up_daily_loads(range_, docs, days[0], days[-1])
    assert sorted((r["load_day"], r["payload"]["main"]["temp"]) for r in appended.collect()) == [(days[0], 1.0), (days[2], 4.0)]
    for read in (WeatherStore.read_cities, WeatherStore.read_facts, WeatherStore.read_quarantine):
        assert sorted(map(str, read(daily).collect())) == sorted(map(str, read(range_).collect()))
    assert catch_up_daily_loads(range_, docs, days[0], days[-1]).count() == 0


def test_refused_load_publishes_nothing(spark, tmp_path):
    docs, day = april_documents(spark), dt.date(2026, 4, 1)
    first = empty_store(spark, tmp_path / "first")
    daily_load(first, docs, day)
    # Another observation already holds the id that the new fact would take.
    store = empty_store(spark, tmp_path / "second")
    store.append_facts(first.read_facts().withColumn("ts", F.lit(dt.datetime(2020, 1, 1))))
    for load in (lambda: daily_load(store, docs, day), lambda: catch_up_daily_loads(store, docs, day, day)):
        with pytest.raises(ConstraintError, match="id already stored"):
            load()
    assert store.read_cities().count() == 0 and store.read_facts().count() == 1
