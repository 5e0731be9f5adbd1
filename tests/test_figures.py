"""Figures in report drafts, and reports from forecasts.  Texts and documents here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from skyledger.reports.figures import check_report_facts, stated_numbers
from skyledger.reports.outlook import forecast_reports

UTC = dt.timezone.utc


def test_stated_numbers(spark):
    cases = {
        "-3 to 4,5 degrees, wind 7.25.": [-3.0, 4.5, 7.25],
        "On 2026-04-01: 9-12 C, low −2": [9.0, 12.0, -2.0],
        "a-5 12026-04-01": [5.0, 12026.0, 4.0, 1.0],
        "3. 3 -3": [3.0, 3.0, -3.0],
        "-2026-04-01": [],
        "no figure": [], "": [], None: [],
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.n for r in df.select("t", stated_numbers(F.col("t")).alias("n")).collect()} == cases


def test_wrong_figures(spark):
    readings = spark.createDataFrame([
        (1, dt.datetime(2026, 4, 1, 6, tzinfo=UTC), " Aville ", None, dt.datetime(2026, 4, 1, 6, tzinfo=UTC), 5.0, 60, None),
        (2, dt.datetime(2026, 4, 1, 9, tzinfo=UTC), "Aville", None, dt.datetime(2026, 4, 1, 6, tzinfo=UTC), 50.0, 60, None),
        (3, dt.datetime(2026, 4, 2, 9, tzinfo=UTC), "Aville", None, dt.datetime(2026, 4, 2, 6, tzinfo=UTC), None, None, None),
    ], "doc_id long, fetched_at timestamp, name string, country string, ts timestamp, temp double, humidity int, wind_speed double")
    refs = spark.createDataFrame([(1, "Aville", None, dt.date(2026, 4, 1)), (2, "Aville", None, dt.date(2026, 4, 2)), (3, "B", "X", dt.date(2026, 4, 1))],
                                 "ref_id long, city string, country string, day date")
    drafts = spark.createDataFrame([(1, 1, "m", "6 and 6.5 and 61, 50 and 6.5"), (2, 1, "m", None), (3, 2, "m", "7"), (4, 3, "m", "7"), (5, 9, "m", "7")],
                                   "draft_id long, ref_id long, model string, text string")
    got = {r.draft_id: (r.n_numbers, r.wrong) for r in check_report_facts(drafts, refs, readings).collect()}
    assert got == {1: (5, [6.5, 50.0, 6.5]), 2: (0, []), 3: (1, None), 4: (1, None)}


def test_reports_use_local_days_of_the_newest_forecast(spark):
    def doc(doc_id, hour, zone, temps):
        first = dt.datetime(2026, 4, 15, 12, tzinfo=UTC).timestamp()
        body = {"city": {"name": "Aville ", "country": "X", "timezone": zone},
                "list": [{"dt": first + 6 * 3600 * i, "main": {"temp": t}} for i, t in enumerate(temps)]}
        return doc_id, "forecast", dt.datetime(2026, 4, 15, hour, tzinfo=UTC), json.dumps(body)

    docs = spark.createDataFrame(
        [doc(1, 6, 0, [1.0] * 9), doc(2, 9, 36000, [10.0, 11.0, 12.0, 13.0, 14.0, 15.0]), doc(3, 13, 0, [2.0] * 9)],
        "doc_id long, kind string, fetched_at timestamp, raw_json string")
    templates = spark.createDataFrame([("en", "{city} {day} {tmin}-{tmax} {desc}")], "lang string, template string")
    got = forecast_reports(docs, templates, dt.datetime(2026, 4, 15, 12, tzinfo=UTC)).orderBy("day").collect()
    # Ten hours ahead of UTC, readings from 14:00 UTC on belong to the next day.
    assert [(r.day.day, r.doc_id, r.n_readings, r.report) for r in got] == [
        (16, 2, 4, "Aville 2026-04-16 11.0-14.0 -"), (17, 2, 1, "Aville 2026-04-17 15.0-15.0 -")]
