"""Polling the weather service without a network.  All answers and keys are made up for the tests."""

import datetime as dt
import io
import urllib.error

import pytest

from skyledger.sources import fetch, service
from skyledger.sources.service import Answer, Pace, weather_service, write_requests

FIRST = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def stand_in(request):
    """Berlin answers at once, Lima on the third attempt, Oslo never, Rome refuses."""
    status = {"Berlin": 200, "Lima": 503 if request.attempt < 3 else 200, "Rome": 404}.get(request.name)
    if status is None:
        raise TimeoutError
    return Answer(status, request.query, request.poll_time, request.attempt)


@pytest.fixture
def options(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("WEATHER_API_KEY", "made-up-secret")
    catalogue = spark.createDataFrame(
        [("Berlin", 52.5, 13.4), ("Lima", -12.0, -77.0), ("Oslo", 59.9, 10.7), ("Rome", 41.9, 12.5), ("Nowhere", None, 1.0)],
        "name string, lat double, lon double")
    write_requests(fetch.request_plan(catalogue, include_forecast=False), str(tmp_path / "plan"), slices=2)
    spark.dataSource.register(weather_service(stand_in))
    return {"requests": str(tmp_path / "plan"), "first": FIRST.isoformat(), "last": "2026-04-01T05:00:00+00:00",
            "every_seconds": "7200", "requests_per_second": "100000", "retry_seconds": "0"}


def test_batch_retries_and_keeps_the_last_answer(spark, options):
    rows = spark.read.format("weather_service").options(**options).load()
    got = {(r["name"], r["poll_time"].hour): (r["attempts"], r["http_status"], r["doc_id"]) for r in rows.collect()}
    want = {"Berlin": (1, 200, 1), "Lima": (3, 200, 3), "Oslo": (3, None, None), "Rome": (1, 404, 1)}
    assert got == {(name, hour): answer for name, answer in want.items() for hour in (0, 2, 4)}
    assert service.polled_as_landed(rows).count() == 9
    assert "made-up-secret" not in rows._jdf.queryExecution().toString()


def test_stream_goes_on_after_the_last_finished_poll(spark, options, tmp_path):
    sink = str(tmp_path / "sink")
    for last in ("2026-04-01T01:00:00+00:00", "2026-04-01T05:00:00+00:00", "2026-04-01T05:00:00+00:00"):
        polls = spark.readStream.format("weather_service").options(**options | {"last": last}).load()
        query = polls.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
        query.trigger(availableNow=True).start(sink).awaitTermination()
        seen = spark.read.parquet(sink).groupBy("poll_time").count().collect()
        assert sorted(map(tuple, seen)) == [(dt.datetime(2026, 4, 1, h), 4) for h in ((0,) if "T01" in last else (0, 2, 4))]


def test_no_source_without_a_key(monkeypatch):
    monkeypatch.delenv("WEATHER_API_KEY", raising=False)
    with pytest.raises(RuntimeError, match="WEATHER_API_KEY"):
        weather_service(stand_in)


def test_pace_keeps_within_the_rate():
    now, passed = [0.0], []
    pace = Pace(4, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s))
    for i in range(9):
        pace.wait()
        passed.append(now[0])
        now[0] += 1.0 if i == 4 else 0.01  # one slow request earns no burst
    assert all(b - a >= 0.25 - 1e-9 for a, b in zip(passed, passed[1:]))


def test_http_service_builds_the_address_and_reports_failures(monkeypatch):
    monkeypatch.setenv("WEATHER_API_KEY", "made-up-secret")
    asked, outcomes = [], []

    class Response(io.BytesIO):
        status = 200

    def urlopen(url, timeout):
        asked.append((url, timeout))
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    ask = service.http_service("https://weather.example/", timeout=7)
    request = service.Request("A", 1.0, 2.0, "current", "lat=1&lon=2", FIRST, 1)
    outcomes += [Response('{"name": "Å"}'.encode()), urllib.error.HTTPError("u", 429, "slow down", {}, io.BytesIO(b"later")),
                 urllib.error.URLError("no route"), TimeoutError()]
    assert ask(request)[:2] == (200, '{"name": "Å"}')
    assert ask(request._replace(kind="forecast"))[:2] == (429, "later")
    for _ in range(2):
        with pytest.raises(TimeoutError) as failure:
            ask(request)
        assert "secret" not in str(failure.value)
    assert asked[0] == ("https://weather.example/weather?lat=1&lon=2&appid=made-up-secret", 7)
    assert asked[1][0].startswith("https://weather.example/forecast?")
