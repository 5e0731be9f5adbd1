"""Streaming jobs against their batch definitions.  Documents here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.plans import loads
from skyledger.plans.store import WeatherStore
from skyledger.streaming.hourly import close_remaining_hours, hourly_aggregates, start_hourly_aggregates
from skyledger.streaming.ingest import appended_since, landed_current_stream, start_incremental_ingest
from skyledger.tables import CITIES_SCHEMA, CURRENT_DOCS_SCHEMA, FACTS_SCHEMA

UTC = dt.timezone.utc


def doc(doc_id, name, fetched, ts, temp, lat=1.0):
    body = {"coord": {"lat": lat, "lon": 2.0}, "main": {"temp": temp, "feels_like": temp, "humidity": 50},
            "wind": {"speed": 1.0}, "weather": [{"description": "clear"}], "dt": ts.timestamp(),
            "sys": {"country": "ZZ"}, "name": name}
    return (doc_id, f"{name}_current.json", name, fetched, 200, json.dumps(body))


def day_docs(day):
    base = dt.datetime(2026, 4, day, tzinfo=UTC)
    def h(x, m=0):
        return base + dt.timedelta(hours=x, minutes=m)

    return [
        doc(day * 100 + 1, "Alpha", h(1, 5), h(1), 10.0),
        doc(day * 100 + 2, "Alpha", h(1, 20), h(1), 11.0),          # correction fetched later
        doc(day * 100 + 3, "Alpha", h(1, 40), h(1, 30), 12.0),
        doc(day * 100 + 4, "Beta", h(6), h(2, 30), 5.0),            # more than two hours late
        doc(day * 100 + 5, "Beta", h(7), h(6, 50), 6.0, lat=3.0),   # moved station
        doc(day * 100 + 6, "Beta", h(23, 55), h(0, 10) - dt.timedelta(days=1), 7.0),  # stale reading
    ]


def land(spark, rows, folder):
    spark.createDataFrame(rows, CURRENT_DOCS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_stream_equals_batch_definition(spark, tmp_path):
    landing = str(tmp_path / "landing")
    rows = []
    for day in (1, 2, 3):
        rows += day_docs(day)
        land(spark, day_docs(day), landing)
    land(spark, [day_docs(3)[0]], landing)  # re-delivery
    start_hourly_aggregates(landed_current_stream(spark, landing, 1), str(tmp_path / "sink"),
                            str(tmp_path / "ckpt")).awaitTermination()
    got = {(r["name"], r["window_start"]): (r["n"], r["temp_mean"], r["temp_max"])
           for r in hourly_aggregates(spark, str(tmp_path / "sink")).collect()}
    alpha1 = dt.datetime(2026, 4, 1, 1, 0)
    assert got[("Alpha", alpha1)] == (2, 11.0, 12.0)        # 10.0 kept over the later 11.0 correction
    assert ("Beta", dt.datetime(2026, 4, 1, 2, 0)) not in got  # late reading dropped
    assert got[("Beta", dt.datetime(2026, 4, 1, 6, 0))] == (1, 6.0, 6.0)


def test_hourly_stream_merges_documents_that_land_late(spark, tmp_path):
    rows = [r for day in (1, 2, 3) for r in day_docs(day)]
    results = []
    for name, parts in (("one", [rows]), ("many", [rows[1::3], rows[2::3], rows[0::3]])):
        folder = tmp_path / name
        for part in parts:
            land(spark, part, str(folder / "landing"))
            start_hourly_aggregates(landed_current_stream(spark, str(folder / "landing"), 1), str(folder / "sink"),
                                    str(folder / "ckpt")).awaitTermination()
        close_remaining_hours(spark, str(folder / "sink"))
        results.append(sorted(map(tuple, hourly_aggregates(spark, str(folder / "sink")).collect())))
    assert results[0] == results[1] and len(results[0]) == 6


def test_open_hours_are_not_emitted(spark, tmp_path):
    hour = dt.datetime(2026, 4, 1, 5, tzinfo=UTC)
    land(spark, [doc(1, "Alpha", hour, hour, 1.0)], str(tmp_path / "landing"))
    start_hourly_aggregates(landed_current_stream(spark, str(tmp_path / "landing"), 1), str(tmp_path / "sink"),
                            str(tmp_path / "ckpt")).awaitTermination()
    assert hourly_aggregates(spark, str(tmp_path / "sink")).isEmpty()
    close_remaining_hours(spark, str(tmp_path / "sink"))
    assert hourly_aggregates(spark, str(tmp_path / "sink")).count() == 1


def test_ingest_equals_daily_loads_and_survives_restart(spark, tmp_path):
    def fresh_store(name):
        store = WeatherStore(spark, str(tmp_path / name))
        store.seed(spark.createDataFrame([], CITIES_SCHEMA), spark.createDataFrame([], FACTS_SCHEMA))
        return store

    all_docs = spark.createDataFrame([r for d in (1, 2, 3) for r in day_docs(d)], CURRENT_DOCS_SCHEMA)
    batch_store = fresh_store("batch")
    for day in (1, 2, 3):
        loads.daily_load(batch_store, all_docs, dt.date(2026, 4, day))

    stream_store = fresh_store("stream")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    empty = stream_store.read_facts().select("id")
    for day in (1, 2):
        land(spark, day_docs(day), landing)
    start_incremental_ingest(stream_store, landed_current_stream(spark, landing, 1), ckpt).awaitTermination()
    land(spark, day_docs(3), landing)
    land(spark, day_docs(2), landing)  # replayed day
    start_incremental_ingest(stream_store, landed_current_stream(spark, landing, 1), ckpt).awaitTermination()

    cols = ["name", "country", "ts", "source", "kind", "id"]
    a = sorted(tuple(r[c] for c in cols) for r in appended_since(batch_store, empty).collect())
    b = sorted(tuple(r[c] for c in cols) for r in appended_since(stream_store, empty).collect())
    assert a == b and len(a) == 12
    dims = [sorted(map(tuple, s.read_cities().orderBy(F.col("city_id")).collect())) for s in (batch_store, stream_store)]
    assert dims[0] == dims[1]
