"""Statistics that follow the fact table, against plain computation.  All facts are made up for the tests."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from skyledger.plans.statistics import DailyStatistics
from skyledger.plans.store import FETCH, WeatherStore
from skyledger.tables import CITIES_SCHEMA, FACTS_SCHEMA

CITIES = [(1, "A", None, 0.0, 0.0), (2, "A", None, 0.0, 0.0), (3, "B", "X", 0.0, 0.0), (4, "C", "X", 0.0, 0.0)]


def made_up_facts(first, count):
    draw = random.Random(first)
    number = lambda low, high: draw.choice([None, round(draw.uniform(low, high), 1)])
    return [(
        i, draw.choice([1, 2, 3, 3, 3, 4, 99, None]), dt.datetime(2026, 4, draw.choice([1, 2, 3]), draw.randrange(24)), "s", "current",
        (i, (number(-9, 30), None, draw.choice([None, 40, 80])), (number(0, 9),), draw.choice([[], [(None,)], [("fog ",)], [("rain",)], [("Snow",)]])),
    ) for i in range(first, first + count)]


def plain(facts):
    names = {c[0]: c[1:3] for c in CITIES}
    groups = defaultdict(list)
    for f in facts:
        if f[1] in names:
            groups[(*names[f[1]], f[2].date())].append(f[5])
    out = {}
    for key, rows in groups.items():
        temps = [r[1][0] for r in rows if r[1][0] is not None]
        humid = [r[1][2] for r in rows if r[1][2] is not None]
        winds = [r[2][0] for r in rows if r[2][0] is not None]
        sky = Counter(r[3][0][0].strip() for r in rows if r[3] and r[3][0][0])
        top = min(sky, key=lambda d: (-sky[d], d)) if sky else None
        near = lambda x: x if x is None else pytest.approx(x)
        mean = lambda values: near(statistics.fmean(values) if values else None)
        out[key] = (len(rows), min(temps, default=None), max(temps, default=None), mean(temps), mean(humid), max(winds, default=None), top), temps
    return out


def check(store, facts):
    want = plain(facts)
    rows = DailyStatistics(store).read().collect()
    assert {tuple(r[:3]): tuple(r[3:10]) for r in rows} == {k: v[0] for k, v in want.items()}
    for r in rows:
        temps, median = want[tuple(r[:3])][1], r["temp_median"]
        assert (median is None) == (not temps)
        if temps:
            assert sum(t <= median for t in temps) >= 0.49 * len(temps) <= sum(t >= median for t in temps) + 1e-9


def test_statistics_follow_loads_rewritten_dates_and_repeats(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    kept = DailyStatistics(store)
    kept.update()
    assert kept.read().collect() == []
    store.publish_cities(spark.createDataFrame(CITIES, CITIES_SCHEMA))
    facts = []
    for first in (0, 1000):
        load = made_up_facts(first, 400)
        store.append_facts(spark.createDataFrame(load, FACTS_SCHEMA))
        facts += load
        days = sorted({f[2].date() for f in load})
        kept.update(days[:1])
        kept.update(days)
        kept.update(days)
        check(store, facts)
    store.compact_facts()
    # Another value for one fact, as a late document brings it.
    changed = (*facts[0][:5], (0, (99.0, None, 1), (50.0,), [("hail",)]))
    no_fetch = {c: F.lit(None).cast(kind) for c, kind in FETCH.items()}
    store.replace_facts(spark.createDataFrame([changed], FACTS_SCHEMA).withColumns(no_fetch))
    kept.update()
    check(store, [changed, *facts[1:]])


def test_an_unfinished_update_is_not_read(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path))
    store.publish_cities(spark.createDataFrame(CITIES, CITIES_SCHEMA))
    facts = made_up_facts(0, 50)
    store.append_facts(spark.createDataFrame(facts, FACTS_SCHEMA))
    kept = DailyStatistics(store)
    kept.update()
    next((tmp_path / "daily_statistics").glob("update=*/_SUCCESS")).unlink()
    kept.update()
    check(store, facts)
