"""File discovery in a landing folder and the archive laws.  Documents here are made up for the tests."""

import json

from skyledger.operators import flatten
from skyledger.sources import landing


def test_read_landed_files_direct_matches_only(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "deeper").mkdir(parents=True)
    series = {"city": {"name": "Alpha", "country": "ZZ", "coord": {"lat": 1.0, "lon": 2.0}},
              "list": [{"dt": 1772409600, "main": {"temp": 1.5, "feels_like": 1.0, "humidity": 50},
                        "wind": {"speed": 2.0}, "weather": [{"description": "mist"}]}]}
    (folder / "Alpha_init.json").write_text(json.dumps(series, indent=2), encoding="utf-8")
    (folder / "Beta_current.json").write_text(json.dumps({"name": "Beta"}), encoding="utf-8")
    (folder / "deeper" / "Gamma_init.json").write_text(json.dumps(series), encoding="utf-8")
    docs = landing.read_landed_files(spark, str(folder), "init")
    rows = docs.collect()
    assert [(r["city"], r["kind"]) for r in rows] == [("Alpha", "init")]
    staged = flatten.stage_history(docs).collect()
    assert [(r["name"], r["temp"], r["description"]) for r in staged] == [("Alpha", 1.5, "mist")]
    assert landing.read_landed_files(spark, str(folder), "forecast").count() == 0


def test_archive_twice_adds_nothing(spark, sf01, tmp_path):
    from skyledger import jobs

    docs = landing.landed_documents(jobs._t(spark, sf01, "current_docs"), jobs._t(spark, sf01, "series_docs"),
                                    current_ok_only=True, series_kinds=("forecast",))
    folder = str(tmp_path / "archive")
    entries = landing.archive_entries(docs)
    first = landing.append_to_archive(spark, entries, folder).count()
    second = landing.append_to_archive(spark, entries, folder).count()
    assert first == docs.dropDuplicates(["kind", "doc_id"]).count() and second == 0
    assert landing.read_archive(spark, folder).count() == first
