"""Keyed merges, ids and the load jobs.  Readings here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.functions.ids import city_id, fact_id
from skyledger.operators import checks, merge
from skyledger.tables import CITIES_SCHEMA
from tests.helpers import rows_of

READING = ("doc_id bigint, fetched_at timestamp, name string, country string, lat double, lon double, "
           "ts timestamp, temp double, feels_like double, humidity int, wind_speed double, description string")


def t(h, m=0, day=15):
    return dt.datetime(2026, 4, day, h, m)


def test_ids_are_injective_and_order_free(spark):
    df = spark.createDataFrame(
        [("ab", "c"), ("a", "bc"), ("a", None), (None, "a"), ("a", ""), ("", "a")], "name string, country string"
    )
    ids = [r["id"] for r in df.select(city_id(F.col("name"), F.col("country")).alias("id")).collect()]
    assert len(set(ids)) == len(ids)
    again = df.orderBy(F.desc("name")).repartition(3).select(
        "name", "country", city_id(F.col("name"), F.col("country")).alias("id")
    )
    assert sorted(ids) == sorted(r["id"] for r in again.collect())
    f = spark.createDataFrame([("a", None, t(1))], "name string, country string, ts timestamp")
    fid = f.select(fact_id(F.col("name"), F.col("country"), F.col("ts"), F.lit("s"), F.lit("k"))).first()[0]
    assert fid not in ids


def test_upsert_latest_wins_and_keeps_ids(spark):
    stored = spark.createDataFrame(
        [(1, "A", "X", 1.0, 1.0), (2, "N", None, 5.0, 5.0), (3, "N", None, 6.0, 6.0), (4, "Keep", "X", 9.0, 9.0)],
        CITIES_SCHEMA,
    )
    readings = spark.createDataFrame([
        (10, t(1), "A", "X", 1.5, 1.5, t(1), 1.0, 1.0, 1, 1.0, "d"),
        (11, t(2), "A", "X", None, 2.5, t(2), 1.0, 1.0, 1, 1.0, "d"),
        (12, t(1), "N", None, 7.0, 7.0, t(1), 1.0, 1.0, 1, 1.0, "d"),
        (13, t(1), "A", "Y", 3.0, 3.0, t(1), 1.0, 1.0, 1, 1.0, "d"),
        (14, t(1), None, "X", 3.0, 3.0, t(1), 1.0, 1.0, 1, 1.0, "d"),
    ], READING)
    coords = merge.latest_city_coords(readings, ["fetched_at", "doc_id"])
    dim = merge.upsert_cities(stored, coords)
    got = {(r["city_id"], r["name"], r["country"]): (r["lat"], r["lon"]) for r in rows_of(dim)}
    new_id = spark.range(1).select(city_id(F.lit("A"), F.lit("Y"))).first()[0]
    assert got == {
        (1, "A", "X"): (None, 2.5),
        (2, "N", None): (7.0, 7.0),
        (3, "N", None): (7.0, 7.0),
        (4, "Keep", "X"): (9.0, 9.0),
        (new_id, "A", "Y"): (3.0, 3.0),
    }
    twice = merge.upsert_cities(dim, coords)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, dim.collect()))
    looked = rows_of(merge.lookup_city(readings, dim))
    assert {r["doc_id"]: r["city_id"] for r in looked} == {10: 1, 11: 1, 12: 2, 13: new_id}


def test_dedup_and_anti_join(spark):
    rows = spark.createDataFrame([
        ("A", None, t(1), t(3), 7), ("A", None, t(1), t(2), 9), ("A", None, t(1), t(2), 8), ("A", "X", t(1), t(5), 1),
    ], "name string, country string, ts timestamp, fetched_at timestamp, doc_id bigint")
    firsts = merge.dedup_fact_keys(rows, ["fetched_at", "doc_id"])
    got = {(r["name"], r["country"], r["ts"]): r["doc_id"] for r in rows_of(firsts)}
    assert got == {("A", None, t(1)): 8, ("A", "X", t(1)): 1}
    stored = spark.createDataFrame([("A", None, t(1))], "name string, country string, ts timestamp")
    left = rows_of(merge.new_facts_anti_join(firsts, stored))
    assert [(r["name"], r["country"]) for r in left] == [("A", "X")]


def test_payload_rounding_and_nulls(spark):
    r = spark.createDataFrame([
        (1, t(0), "A", None, None, None, dt.datetime(1970, 1, 1, 0, 0, 10, 500000), None, None, None, None, None),
        (2, t(0), "A", None, None, None, dt.datetime(1970, 1, 1, 0, 0, 11, 500000), 1.0, 2.0, 3, 4.0, "x"),
    ], READING)
    out = {x["doc_id"]: x["payload"] for x in rows_of(merge.build_payload(r))}
    assert out[1]["dt"] == 10 and out[2]["dt"] == 12
    assert out[1]["weather"] == [{"description": None}] and out[1]["main"]["temp"] is None
    assert out[2]["main"] == {"temp": 1.0, "feels_like": 2.0, "humidity": 3}


def test_today_filter_time_zone(spark):
    r = spark.createDataFrame([(1, t(0), "A", None, None, None, dt.datetime(2026, 4, 1, 23, 30),
                                None, None, None, None, None)], READING)
    assert checks.today_filter(r, dt.date(2026, 4, 2), "UTC").count() == 0
    assert checks.today_filter(r, dt.date(2026, 4, 2), "Asia/Tokyo").count() == 1


def test_daily_load_replay_changes_nothing(spark, sf01):
    out = {r["table_name"]: r for r in rows_of(jobs.replay_daily_load(spark, sf01))}
    for name in ("cities", "weather_raw"):
        assert out[name]["rows_after_first"] == out[name]["rows_after_second"]
        assert out[name]["changed"] is False


def test_crash_recovery_equals_clean_run(spark, sf01):
    out = rows_of(jobs.crash_recovery_replay(spark, sf01))
    assert all(r["equal_to_clean"] for r in out)


def test_daily_load_appends_only_same_day_new_keys(spark, sf01):
    appended = jobs.daily_load(spark, sf01)
    rows = rows_of(appended)
    assert rows and all(r["ts"].date() == dt.date(2026, 4, 15) for r in rows)
    assert len({(r["name"], r["country"], r["ts"]) for r in rows}) == len(rows)
    stored = jobs._t(spark, sf01, "weather_raw").select("id")
    assert appended.join(stored, "id", "left_semi").count() == 0


def test_backfill_second_run_appends_nothing(spark, sf01):
    from skyledger.plans import loads
    store = jobs.seeded_store(spark, sf01)
    series = jobs._t(spark, sf01, "series_docs")
    first = loads.backfill_load(store, series).appended.count()
    second = loads.backfill_load(store, series).appended.count()
    assert first > 0 and second == 0


def test_constraint_check_rejects_repeated_key(spark):
    dim = spark.createDataFrame([(1, "A", "X", 0.0, 0.0)], CITIES_SCHEMA)
    facts = spark.createDataFrame(
        [("A", "X", t(1), "s", "k", 5, None, 1), ("A", "X", t(1), "s", "k", 6, None, 1)],
        "name string, country string, ts timestamp, source string, kind string, id bigint, "
        "payload struct<dt:bigint>, city_id bigint",
    )
    with pytest.raises(checks.ConstraintError):
        checks.check_load(dim, dim, facts, None)


def test_daily_run_on_an_empty_store_backfills_first(spark, sf01, tmp_path):
    from skyledger.plans import loads
    from skyledger.plans.store import WeatherStore

    store = WeatherStore(spark, str(tmp_path / "fresh"))
    docs, series = jobs._t(spark, sf01, "current_docs"), jobs._t(spark, sf01, "series_docs")
    out = loads.daily_run(store, docs, series, dt.date(2026, 4, 15))
    assert out["created"] == {"cities": True, "weather_raw": True}
    assert out["probe"]["branch"] == "prepare_init_files"
    facts = store.read_facts()
    n_facts = facts.count()
    kinds = {(r["source"], r["kind"]) for r in facts.select("source", "kind").distinct().collect()}
    assert kinds == {("bootstrap", "forecast"), ("openweather", "current")}
    again = loads.daily_run(store, docs, series, dt.date(2026, 4, 15))
    assert again["probe"]["branch"] == "skip_init" and again["backfill"] is None
    assert again["daily"].appended.count() == 0 and store.read_facts().count() == n_facts
