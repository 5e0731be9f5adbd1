"""Approximate aggregates against exact answers, and the payload JSON round trip."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.tables import PAYLOAD_TYPE


def exact_quantile(values, q):
    v = sorted(values)
    k = max(1, math.ceil(q * len(v)))
    return v[k - 1]


def test_approx_quantiles_within_tolerance(spark, data_root):
    for scale in ("sf0.01", "sf0.1", "odd"):
        folder = f"{data_root}/{scale}"
        got = {r["city_id"]: r for r in jobs.approx_temperature_quantiles(spark, folder).collect()}
        temps = defaultdict(list)
        facts = jobs._t(spark, folder, "weather_raw").select("city_id", F.col("payload.main.temp").alias("t"))
        for r in facts.where("city_id IS NOT NULL AND t IS NOT NULL").collect():
            temps[r["city_id"]].append(r["t"])
        assert set(got) == set(temps)
        for cid, vals in temps.items():
            assert got[cid]["n"] == len(vals)
            for q, col in ((0.5, "p50"), (0.9, "p90")):
                lo, hi = exact_quantile(vals, max(q - 0.01, 0.0)), exact_quantile(vals, min(q + 0.01, 1.0))
                exact = exact_quantile(vals, q)
                v = got[cid][col]
                assert lo <= v <= hi or abs(v - exact) <= 0.05 * abs(exact)


def test_approx_distinct_cities_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {(r["country"], r["day"]): r["n_cities"] for r in jobs.approx_distinct_cities_by_country(spark, folder).collect()}
    f = jobs._t(spark, folder, "weather_raw").join(jobs._t(spark, folder, "cities").select("city_id", "country"), "city_id")
    exact = {(r["country"], r["day"]): r["n"] for r in
             f.groupBy("country", F.to_date("ts").alias("day")).agg(F.countDistinct("city_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_payload_json_round_trips(spark, data_root):
    for scale in ("sf0.01", "odd"):
        out = jobs.export_payload_json(spark, f"{data_root}/{scale}")
        back = out.select("id", F.from_json("payload_json", PAYLOAD_TYPE).alias("p"))
        orig = jobs._t(spark, f"{data_root}/{scale}", "weather_raw").select("id", F.col("payload").alias("p"))
        assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
        keys = out.select(F.json_object_keys("payload_json").alias("k")).distinct().collect()
        assert [r["k"] for r in keys] == [["dt", "main", "wind", "weather"]]
