"""Ingest in any order of arrival.  All documents are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from skyledger.plans.store import WeatherStore
from skyledger.streaming.late import ingest_any_order
from skyledger.tables import CURRENT_DOCS_SCHEMA

DAY = dt.datetime(2026, 4, 2)


def document(i, hour, name="A", observed=None, lat=None, temp=None):
    at = DAY + dt.timedelta(hours=hour)
    seconds = int((observed or at).replace(tzinfo=dt.timezone.utc).timestamp())
    body = {"name": name, "dt": seconds, "coord": {"lat": i if lat is None else lat, "lon": 0}, "main": {"temp": i if temp is None else temp}}
    return i, f"{i}.json", name or "A", at, 200, json.dumps(body)


def documents():
    nine = DAY + dt.timedelta(hours=9)
    docs = [document(i, 9 + i, observed=nine) for i in range(1, 6)]  # one observation, fetched five times
    docs += [document(10 + i, i * 7, name="B") for i in range(6)]
    docs += [document(20, 30, observed=nine), document(21, 40, name=None), (22, "x", "A", DAY, 200, "{")]  # stale, nameless, broken
    return docs


def result(store):
    cities = {r["city_id"]: (r["name"], r["lat"]) for r in store.read_cities().collect()}
    facts = sorted((cities[r["city_id"]][0], r["ts"], r["payload"]["main"]["temp"]) for r in store.read_facts().collect())
    return sorted(cities.values()), facts


@pytest.mark.parametrize("seed", [0, 1])
def test_any_order_and_repeats_give_the_same_tables(spark, tmp_path, seed):
    docs = documents()
    wanted = ([("A", 20.0), ("B", 15.0)], [("A", DAY + dt.timedelta(hours=9), 1.0)] + [
        ("B", DAY + dt.timedelta(hours=i * 7), 10.0 + i) for i in range(6)])
    random.Random(seed).shuffle(docs)
    if seed == 0:
        docs.sort(key=lambda d: d[3], reverse=True)
    store = WeatherStore(spark, str(tmp_path))
    store.create_tables()
    for batch in (docs[:5], docs[5:9], docs[9:], docs[3:6]):
        ingest_any_order(store, spark.createDataFrame(batch, CURRENT_DOCS_SCHEMA))
    assert result(store) == wanted
    store.compact_facts()
    ingest_any_order(store, spark.createDataFrame(docs, CURRENT_DOCS_SCHEMA))
    assert result(store) == wanted


def test_facts_of_other_loads_stay(spark, tmp_path):
    from skyledger.plans.loads import daily_load

    store = WeatherStore(spark, str(tmp_path))
    store.create_tables()
    late, early = document(5, 12, observed=DAY, temp=5.0), document(1, 6, observed=DAY, temp=1.0)
    daily_load(store, spark.createDataFrame([late], CURRENT_DOCS_SCHEMA), DAY.date())
    ingest_any_order(store, spark.createDataFrame([early], CURRENT_DOCS_SCHEMA))
    assert [f[2] for f in result(store)[1]] == [5.0]


def test_a_stopped_replacement_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    store = WeatherStore(spark, str(tmp_path))
    store.create_tables()
    late, early = document(5, 12, observed=DAY), document(1, 6, observed=DAY)
    ingest_any_order(store, spark.createDataFrame([late], CURRENT_DOCS_SCHEMA))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(store, "replace_facts", stop)
        ingest_any_order(store, spark.createDataFrame([early], CURRENT_DOCS_SCHEMA))
    assert [f[2] for f in result(store)[1]] == [5.0]
    ingest_any_order(store, spark.createDataFrame([early], CURRENT_DOCS_SCHEMA))
    assert [f[2] for f in result(store)[1]] == [1.0]
