"""Forecast correction: closer to later observations, and learned from the past alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger import jobs
from skyledger.operators.correction import ForecastCorrection
from skyledger.operators.flatten import stage_current, stage_forecasts
from skyledger.operators.forecasts import forecast_vs_observed
from skyledger.tables import read_table

UTC = dt.timezone.utc
FORECAST = "doc_id long, pos int, name string, country string, ts timestamp, lead_hours double, temp double"
READING = "doc_id long, name string, country string, ts timestamp, temp double"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_corrected_forecasts_come_closer(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    corrected = jobs.correct_forecasts(spark, folder)
    assert corrected.where("corrected_temp is null").isEmpty()
    matched = forecast_vs_observed(
        stage_forecasts(read_table(spark, folder, "series_docs")), stage_current(read_table(spark, folder, "current_docs")))
    both = corrected.join(matched.select("doc_id", "pos", "observed_temp"), ["doc_id", "pos"])
    n, before, after = both.agg(F.count("*"), F.avg(F.abs(F.col("temp") - F.col("observed_temp"))),
                                F.avg(F.abs(F.col("corrected_temp") - F.col("observed_temp")))).first()
    print(scale, n, before, after)
    assert n >= 200 and after <= 0.85 * before


def test_shares_and_unknown_places(spark):
    # Made-up weather: usually 10 degrees at noon; forecasts a day ahead depart twice as far as the weather does.
    noon = lambda day: dt.datetime(2026, 4, day, 12, tzinfo=UTC)
    departures = [4.0, -4.0] * 10
    seen = spark.createDataFrame([(i, "Aville", None, noon(i + 1), 10 + d) for i, d in enumerate(departures)], READING)
    told = spark.createDataFrame([(i, 0, "Aville", None, noon(i + 1), 30.0, 10 + 2 * d) for i, d in enumerate(departures)], FORECAST)
    learned = ForecastCorrection.learn(told, seen)
    share = (8 * 4 * 20 + 50) / (8 * 8 * 20 + 50)
    assert learned.trust.collect() == [(1, round(share, 6))]
    new = spark.createDataFrame([
        (50, 0, "Aville", None, noon(28), 30.0, 18.0), (50, 1, "Aville", None, noon(28), 60.0, 18.0),  # no such lead was seen
        (51, 0, "Aville", "X", noon(28), 30.0, 18.0), (52, 0, "Aville", None, noon(28), -1.0, 18.0), (53, 0, None, None, noon(28), 30.0, 18.0),
    ], FORECAST)
    got = {(r.doc_id, r.pos): r.corrected_temp for r in learned.correct(new).collect()}
    assert got == {(50, 0): pytest.approx(10 + 8 * share, abs=1e-4), (50, 1): 18.0, (51, 0): 18.0}
    empty = ForecastCorrection.learn(told.limit(0), seen.limit(0))
    assert {r.corrected_temp for r in empty.correct(new).collect()} == {18.0}
