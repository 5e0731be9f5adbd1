"""Validation and flattening of landed documents, on hand-built documents.

All documents here are made up for the tests.
"""

import datetime as dt
import json

import pytest

from skyledger.operators import flatten
from skyledger.tables import CURRENT_DOCS_SCHEMA, SERIES_DOCS_SCHEMA
from tests.helpers import rows_of

T0 = dt.datetime(2026, 4, 15, 6, 0, tzinfo=dt.timezone.utc)


def current_doc(doc_id, body, status=200, city="Alpha"):
    raw = body if isinstance(body, str) else json.dumps(body)
    return (doc_id, f"archive/20260415/{city}_current.json", city, T0, status, raw)


def full_body(**over):
    b = {
        "coord": {"lon": 12.25, "lat": -41.5},
        "weather": [{"description": "thin haze"}],
        "main": {"temp": -3.5, "feels_like": -8.25, "humidity": 81},
        "wind": {"speed": 11.75},
        "dt": 1776232800,
        "sys": {"country": "XA"},
        "name": "Alpha",
    }
    b.update(over)
    return b


@pytest.fixture()
def current(spark):
    docs = [
        current_doc(1, full_body()),
        current_doc(1, full_body()),  # re-delivered copy
        current_doc(2, '{"cod": 401, "message": "bad key"}', status=401),
        current_doc(3, '{"name": "Alpha", "main": {"temp": 1'),  # truncated
        current_doc(4, "null"),
        current_doc(5, full_body(main={"temp": 1.0, "humidity": 60.5})),
        current_doc(6, full_body(main={"temp": 21, "humidity": "60"})),
        current_doc(7, full_body(dt="1776232800")),
        current_doc(8, full_body(dt=1776232800.5)),
        current_doc(9, full_body(weather=[])),
        current_doc(10, full_body(weather=[None])),
        current_doc(11, full_body(weather=[{"description": "first"}, {"description": "second"}])),
        current_doc(12, full_body(name="", sys={"country": ""}, weather=[{"description": ""}])),
        current_doc(13, {"name": "Bare"}),
        current_doc(14, full_body(name="  Padded  ")),
        current_doc(15, json.dumps(full_body()) + " trailing"),
        current_doc(16, full_body(dt=True)),
        current_doc(17, full_body(main={"temp": 1.0, "humidity": 60.0})),
        current_doc(18, full_body(main={"temp": 1.0, "humidity": "+7"})),
    ]
    return spark.createDataFrame(docs, CURRENT_DOCS_SCHEMA)


def test_validate_current_reasons(current):
    got = {r["doc_id"]: r["reason"] for r in rows_of(flatten.validate_documents(current, None))}
    assert got == {2: "http_error", 3: "malformed", 4: "not_object", 5: "bad_humidity",
                   15: "malformed", 17: "bad_humidity"}


def test_stage_current_fields(current):
    rows = {r["doc_id"]: r for r in rows_of(flatten.stage_current(current))}
    assert set(rows) == {1, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 18}
    r1 = rows[1]
    assert (r1["name"], r1["country"], r1["lat"], r1["lon"]) == ("Alpha", "XA", -41.5, 12.25)
    assert r1["ts"] == dt.datetime(2026, 4, 15, 6, 0)
    assert (r1["temp"], r1["humidity"], r1["wind_speed"], r1["description"]) == (-3.5, 81, 11.75, "thin haze")
    assert rows[6]["temp"] == 21.0 and rows[6]["humidity"] == 60
    assert rows[18]["humidity"] == 7
    assert rows[7]["ts"] is None and rows[16]["ts"] is None
    assert rows[8]["ts"] == dt.datetime(2026, 4, 15, 6, 0, 0, 500000)
    assert rows[9]["description"] is None and rows[10]["description"] is None
    assert rows[11]["description"] == "first"
    assert rows[12]["name"] is None and rows[12]["country"] is None and rows[12]["description"] is None
    r13 = rows[13]
    assert r13["name"] == "Bare" and r13["lat"] is None and r13["temp"] is None and r13["ts"] is None
    assert rows[14]["name"] == "  Padded  "


def series_doc(doc_id, body, kind="init", city="Alpha"):
    raw = body if isinstance(body, str) else json.dumps(body, indent=2)
    return (doc_id, f"init/{city}_{kind}.json", city, kind, T0, raw)


def element(dt_value=1772409600, **over):
    e = {"dt": dt_value, "main": {"temp": 19.5, "feels_like": 19.2, "humidity": 61},
         "wind": {"speed": 1.15}, "weather": [{"description": "patchy cloud"}]}
    e.update(over)
    return e


@pytest.fixture()
def series(spark):
    header = {"name": "Alpha", "country": "XA", "coord": {"lat": 1.5, "lon": 2.5}}
    docs = [
        series_doc(1, {"city": header, "list": [element(), element(1772496000), element(1772496000)]}),
        series_doc(2, "null"),
        series_doc(3, {"city": {}, "list": []}),
        series_doc(4, {"city": header, "list": [element(), None]}),
        series_doc(5, {"city": header, "list": [element(main={"temp": 1, "humidity": 50.5})]}),
        series_doc(6, '{"city": {"name": "Alpha"}, "list": [{"dt": 1'),
        series_doc(7, {"city": header, "list": [element("1772409600"), element(main=None), element(weather=[])]}),
        series_doc(8, {"city": {**header, "name": " Alpha "}, "list": [element(wind={"speed": 3})]}),
    ]
    return spark.createDataFrame(docs, SERIES_DOCS_SCHEMA)


def test_validate_series_reasons(series):
    got = {r["doc_id"]: r["reason"] for r in rows_of(flatten.validate_documents(None, series))}
    assert got == {2: "not_object", 3: "empty_series", 4: "null_element", 5: "bad_humidity", 6: "malformed"}


def test_stage_history_rows(series):
    rows = {(r["doc_id"], r["pos"]): r for r in rows_of(flatten.stage_history(series))}
    assert set(rows) == {(1, 0), (1, 1), (1, 2), (7, 0), (7, 1), (7, 2), (8, 0)}
    assert rows[(1, 1)]["ts"] == rows[(1, 2)]["ts"]
    assert rows[(1, 0)]["lat"] == 1.5 and rows[(1, 0)]["country"] == "XA"
    assert rows[(7, 0)]["ts"] is None
    assert rows[(7, 1)]["temp"] is None and rows[(7, 1)]["ts"] is not None
    assert rows[(7, 2)]["description"] is None
    assert rows[(8, 0)]["name"] == " Alpha " and rows[(8, 0)]["wind_speed"] == 3.0


def test_stage_forecasts_lead_and_extras(spark):
    header = {"name": "Alpha", "country": "XA", "coord": {"lat": 1.5, "lon": 2.5}}
    target = int(T0.timestamp()) + 3 * 3600
    e = element(target, main={"temp": 5.0, "feels_like": 4.0, "humidity": 50, "temp_min": 4.5,
                               "temp_max": 5.5, "pressure": 1010}, clouds={"all": 40}, pop=0.2,
                rain={"3h": 0.7})
    docs = spark.createDataFrame([series_doc(1, {"cod": "200", "city": header, "list": [e, element(target)]},
                                             kind="forecast")], SERIES_DOCS_SCHEMA)
    rows = sorted(rows_of(flatten.stage_forecasts(docs)), key=lambda r: r["pos"])
    assert rows[0]["lead_hours"] == pytest.approx(3.0)
    assert (rows[0]["temp_min"], rows[0]["temp_max"], rows[0]["pressure"], rows[0]["clouds"],
            rows[0]["pop"], rows[0]["rain_3h"]) == (4.5, 5.5, 1010, 40, 0.2, 0.7)
    assert rows[1]["rain_3h"] is None
