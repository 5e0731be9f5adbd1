"""Staging CSV round trip.  Text values here are made up for the tests."""

import datetime as dt
from collections import Counter

import pytest

from skyledger.sources import staging_csv
from tests.helpers import rows_of

SCHEMA = staging_csv.STAGING_SCHEMA


def test_round_trip_keeps_every_value(spark, tmp_path):
    rows = [
        (1, "a,b", 'say "hi"', 1.5, -2.25, dt.datetime(2026, 4, 15, 6, 0), 1.0, None, 5, 0.1, "multi\nline"),
        (2, "  padded  ", None, None, None, dt.datetime(2026, 4, 15, 6, 0, 0, 123456), None, None, None, None, "crlf\r\nend"),
        (3, "Nøtønømø 서울", "ÉÈ", 1e-5, 123456789.125, None, -0.0, 2.0, -3, 1e20, " lead"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = str(tmp_path / "csv")
    staging_csv.write_staging_csv(df, folder)
    back = staging_csv.read_staging_csv(spark, folder)
    assert sorted(map(tuple, (r.values() for r in rows_of(back)))) == sorted(rows)


def test_padded_text_is_quoted(spark, tmp_path):
    row = (2, " padded ", "", None, None, None, None, None, None, None, "plain")
    folder = tmp_path / "csv"
    staging_csv.write_staging_csv(spark.createDataFrame([row], SCHEMA), str(folder))
    text = "".join(p.read_text(encoding="utf-8") for p in folder.glob("part-*"))
    assert text == ",".join(staging_csv.STAGING_COLUMNS) + '\n2," padded ","",,,,,,,,plain\n'


def test_bad_value_in_any_column_fails_the_load(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "bad.csv").write_text(",".join(staging_csv.STAGING_COLUMNS) + "\n1,a,,,,,,,60.5,,\n", encoding="utf-8")
    with pytest.raises(Exception, match="60.5|MALFORMED"):
        staging_csv.read_staging_csv(spark, str(folder))


def test_round_trip_of_staged_readings(spark, sf01):
    from skyledger import jobs
    back = jobs.staging_csv_round_trip(spark, sf01)
    staged = jobs.stage_current(spark, sf01).drop("fetched_at")
    cols = staged.columns
    assert Counter(tuple(r[c] for c in cols) for r in back.collect()) == Counter(
        tuple(r[c] for c in cols) for r in staged.collect()
    )


def test_staging_folder_names():
    now = dt.datetime(2031, 1, 3, 4, 5, 6, tzinfo=dt.timezone.utc)
    assert staging_csv.staging_folder("/x/", "daily", now) == "/x/today_20310103_040506"
    assert staging_csv.staging_folder("/x", "backfill") == "/x/init"
