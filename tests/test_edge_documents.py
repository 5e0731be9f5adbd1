"""Malformed and unusual documents, templates and stored rows; all of them made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions.json_docs import is_single_json_value
from skyledger.operators import checks, flatten
from skyledger.sources import fetch, landing
from skyledger.tables import CITIES_SCHEMA, FACTS_SCHEMA, SERIES_DOCS_SCHEMA

T0 = dt.datetime(2026, 4, 15, 6, 0, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("raw, valid", [
    ('{"name": "A"}', True), ('{"a": 1, "a": 2}', True), ("null", True), (' [1, 2]\n', True), ('"]"', True),
    ('{"name": "A"}]', False), ('{"name": "A"}] junk', False), ("{'name': 'A'}", False), ('{"name": "A\nB"}', False),
    ('{"a": 1} {"b": 2}', False), ('{"a": 1', False), ('{"a": NaN}', False), ("", False), ("1, 2", False), (None, False),
])
def test_single_json_value(spark, raw, valid):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(is_single_json_value(F.col("raw"))).first()[0] is valid


def test_one_bad_element_leaves_the_series(spark):
    body = '{"city": {"name": "Alpha"}, "list": [{"dt": 1776232800, "main": {"temp": 4.5, "pressure": 1013.0}, "clouds": {"all": 40.0}}, "oops"]}'
    docs = spark.createDataFrame([(1, "f", "Alpha", "forecast", T0, body)], SERIES_DOCS_SCHEMA)
    assert flatten.validate_documents(None, docs).count() == 0
    first, second = flatten.stage_forecasts(docs).orderBy("pos").collect()
    assert (first.temp, first.pressure, first.clouds) == (4.5, 1013, 40)
    assert second.ts is None and second.name == "Alpha"


def test_archived_documents_can_be_staged(spark, tmp_path):
    body = '{"name": "Alpha", "dt": 1776232800, "main": {"temp": 4.5}}'
    docs = spark.createDataFrame(
        [(1, "a", "Alpha", "current", T0, 200, body), (2, "b", "Beta", "current", T0, 401, '{"cod": 401}')],
        "doc_id long, file_name string, city string, kind string, fetched_at timestamp, http_status int, raw_json string")
    landing.append_to_archive(spark, landing.archive_entries(docs), f"{tmp_path}/archive")
    archived = landing.read_archive(spark, f"{tmp_path}/archive")
    assert [r.temp for r in flatten.stage_current(archived).collect()] == [4.5]
    assert [r.reason for r in flatten.validate_documents(archived, None).collect()] == ["http_error"]


def test_stored_repeats_do_not_block_a_load(spark):
    stored = spark.createDataFrame([(1, "A", None, 0.0, 0.0), (1, "B", None, 0.0, 0.0)], CITIES_SCHEMA)
    new = spark.createDataFrame([(2, "C", None, 0.0, 0.0)], CITIES_SCHEMA)
    facts = spark.createDataFrame([], f"{FACTS_SCHEMA}, name string, country string")
    checks.check_load(stored.union(new), stored, facts, None)
    with pytest.raises(checks.ConstraintError):
        checks.check_load(stored.union(new).union(new), stored, facts, None)


def test_small_coordinates_keep_their_digits(spark):
    df = spark.createDataFrame([(0.0012345678901234567,)], "x double")
    assert float(df.select(fetch.plain_decimal(F.col("x"))).first()[0]) == 0.0012345678901234567


def test_missing_key_raises(monkeypatch):
    monkeypatch.delenv("WEATHER_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="not set"):
        fetch.http_transport("http://localhost")("current", "lat=1")
