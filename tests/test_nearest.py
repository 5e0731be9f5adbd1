"""Nearest neighbours against brute force.  All places and readings are made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from skyledger import jobs
from skyledger.operators.nearest import LEAF, MATCH_CITIES_BY_PLACE_SQL, Leaves, match_cities_by_place, nearest

ENTRIES = "name string, lat double, lon double"
CITIES = "city_id long, name string, country string, lat double, lon double"


@pytest.mark.parametrize("dims", [1, 3, 5])
def test_nearest_equals_brute_force(spark, dims):
    """Clusters, far-off queries, repeated points and groups of different size."""
    draw = random.Random(dims)
    spot = lambda spread: [draw.gauss(0, spread) for _ in range(dims)]
    points = [(i, spot(draw.choice([0.01, 1, 50])), draw.choice("ab"), draw.randrange(4)) for i in range(120)]
    points += [(200 + i, points[0][1], "a", i % 4) for i in range(6)]
    queries = [(i, draw.choice("abc"), spot(draw.choice([0.01, 1, 500])), draw.randrange(4)) for i in range(60)]
    queries += [(100 + i, "a", points[0][1], i) for i in range(4)]
    want = {}
    for q, group, at, owner in queries:
        near = [(round(math.dist(at, p[1]), 12), p[0]) for p in points if p[2] == group and p[3] != owner]
        if near:
            want[q] = min(near)[::-1]
    found = nearest(
        spark.createDataFrame(queries, "q int, grp string, at array<double>, owner int"),
        spark.createDataFrame(points, "id long, at array<double>, grp string, owner int"), ["q", "grp"], dims, ["grp"], "owner")
    assert {r["q"]: (r["id"], round(r["distance"], 12)) for r in found.collect()} == want


def test_places_beyond_the_date_line_and_at_the_poles(spark):
    cities = [(5, "west", None, 0.0, -179.9), (4, "east", "X", 0.0, 170.0), (3, "north", None, 90.0, 77.0), (2, "again", None, 90.0, 77.0),
              (1, "broken", None, 91.0, 0.0), (0, "unknown", None, None, None)]
    entries = [("a", 0.0, 180.0), ("b", 0.0, -180.0), ("c", 89.9, -100.0), ("d", 90.0, 0.0), ("d", 90.0, 0.0), ("e", 95.0, 0.0), ("f", None, 1.0), ("g", -90.0, 0.0)]
    found = match_cities_by_place(spark.createDataFrame(entries, ENTRIES), spark.createDataFrame(cities, CITIES)).collect()
    got = {r["name"]: (r["city_id"], round(r["distance_km"], 2)) for r in found}
    assert len(found) == 5 and got["a"] == got["b"] == (5, 11.12) and got["c"] == (2, 11.12) and got["d"] == (2, 0.0)
    assert got["g"][0] in (4, 5) and got["g"][1] == 10007.56
    nowhere = spark.createDataFrame(cities[4:], CITIES)
    assert match_cities_by_place(spark.createDataFrame(entries, ENTRIES), nowhere).collect() == []


def test_reports_come_from_the_most_similar_other_day(spark, sf01):
    from skyledger.operators import flatten
    from skyledger.reports import similar
    from skyledger.tables import read_table

    readings = flatten.stage_current(read_table(spark, sf01, "current_docs"))
    refs = {r["ref_id"]: r for r in jobs.clean_reference_reports(spark, sf01).collect()}
    days = {tuple(r[:3]): r["at"] for r in similar.scaled(similar.city_days(readings)).collect()}
    sources = [(r["lang"], (r["city"].strip(), r["country"], r["day"]), i) for i, r in refs.items()]
    sources = [s for s in sources if s[1] in days]
    got = jobs.reports_from_similar_days(spark, sf01).collect()
    assert len(got) == len(days) * len({s[0] for s in sources})
    for r in got:
        own = (r["name"], r["country"], r["day"])
        near = min(math.dist(days[own], days[day]) for lang, day, _ in sources if lang == r["lang"] and day != own)
        assert r["distance"] == pytest.approx(near, abs=1e-9)
        source = refs[r["ref_id"]]
        assert r["report"] == source["text"].replace(source["city"].strip(), r["name"])


def test_similar_days_without_reports_or_spread(spark):
    from skyledger.reports.similar import reports_from_similar_days

    at = dt.datetime(2026, 4, 1, 6)
    readings = spark.createDataFrame(
        [("A ", None, at, at, 1, 5.0, 50, 1.0), ("B", None, at, at, 2, 5.0, 50, 1.0), ("C", None, at, at, 3, None, 50, 1.0)],
        "name string, country string, ts timestamp, fetched_at timestamp, doc_id long, temp double, humidity int, wind_speed double")
    refs = spark.createDataFrame([(7, "A", None, at.date(), "en", "A was mild, so was A.")],
                                 "ref_id long, city string, country string, day date, lang string, text string")
    assert [tuple(r) for r in reports_from_similar_days(readings, refs).collect()] == [("B", None, at.date(), "en", 7, 0.0, "B was mild, so was B.")]
    assert reports_from_similar_days(readings, refs.limit(0)).collect() == []
    assert reports_from_similar_days(readings.limit(0), refs).collect() == []


def test_clustered_points_fill_no_leaf():
    draw = np.random.default_rng(4)
    at = np.concatenate([draw.normal(0, 0.001, (20_000, 5)), draw.normal(0, 100, (200, 5))])
    leaves = Leaves(at, len(at))
    row, own = leaves.around(at, np.zeros(len(at)))
    assert len(row) == len(at) and np.bincount(own).max() <= 2 * LEAF
    home = set(zip(row[row < 50], own[row < 50]))
    row, near = leaves.around(at[:50], np.full(50, 1e-5))
    assert len(row) < 150 and home <= set(zip(row, near))
