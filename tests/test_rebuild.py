"""Loading staging files.  All lines are made up for the tests."""

import datetime as dt

from skyledger.plans.rebuild import load_staging_files
from skyledger.plans.store import WeatherStore

HEADER = "name,country,lat,lon,ts,temp,feels_like,humidity,wind_speed,description\n"


def write(folder, name, *lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(HEADER + "".join(f"{line}\n" for line in lines), encoding="utf-8")


def rebuilt(spark, tmp_path):
    store = WeatherStore(spark, str(tmp_path / "store"))
    load_staging_files(store, str(tmp_path / "files"))
    facts = store.read_facts().join(store.read_cities(), "city_id").collect()
    return store, sorted((r["name"], r["lat"], r["ts"], r["kind"], r["payload"]["main"]["temp"]) for r in facts)


def test_lines_load_in_the_order_of_files_parts_and_lines(spark, tmp_path):
    """The first line of a fact key and the last coordinates of a city win, also across part files."""
    files = tmp_path / "files"
    write(files, "init_db.csv/part-00000.csv", "A,X,1.0,1.0,2026-03-01T00:00:00+00:00,5.0,,,,", "A,X,1.1,1.0,2026-03-01T00:00:00+00:00,6.0,,,,")
    write(files, "init_db.csv/part-00001.csv", "A,X,1.2,1.0,2026-03-01T00:00:00+00:00,7.0,,,,", "A,X,9.0,1.0,,7.0,,,,", ",X,9.0,1.0,,7.0,,,,")
    write(files, "today_20260402.csv", "A,X,3.0,1.0,2026-04-02T01:00:00+00:00,10.0,,60,,", "B,,4.0,1.0,2026-04-01T01:00:00+00:00,11.0,,,,")
    write(files, "today_20260401_062655.csv", "A,X,2.0,1.0,2026-04-02T01:00:00+00:00,8.0,,,,", "A,X,2.0,1.0,2026-04-01T01:00:00+00:00,9.0,,,,")
    write(files, "notes.csv", "C,,1.0,1.0,2026-04-01T01:00:00+00:00,1.0,,,,")
    store, facts = rebuilt(spark, tmp_path)
    assert facts == [
        ("A", 3.0, dt.datetime(2026, 3, 1), "forecast", 5.0),
        ("A", 3.0, dt.datetime(2026, 4, 1, 1), "current", 9.0),
        ("A", 3.0, dt.datetime(2026, 4, 2, 1), "current", 10.0)]
    assert {r["name"]: r["lat"] for r in store.read_cities().collect()} == {"A": 3.0, "B": 4.0}
    assert sorted((r["source_table"], r["pos"], r["reason"]) for r in store.read_quarantine().collect()) == [
        ("init_db.csv/part-00001.csv", 1, "ts_null"), ("init_db.csv/part-00001.csv", 2, "ts_null")]


def test_one_bad_value_refuses_its_whole_file(spark, tmp_path):
    files = tmp_path / "files"
    good = "A,X,1.0,1.0,2026-04-01T01:00:00+00:00,5.0,,60,,"
    write(files, "today_20260401.csv", good)
    for day, bad in enumerate(["x.5,1.0,2026-04-02T01:00:00+00:00,5.0,,60,,", "1.0,1.0,yesterday,5.0,,60,,",
                               "1.0,1.0,2026-04-02T01:00:00+00:00,5.0,,60.5,,", "1.0,1.0"], 2):
        write(files, f"today_2026040{day}.csv", f"B,X,1.0,1.0,2026-04-0{day}T01:00:00+00:00,5.0,,60,,", f"B,X,{bad}")
    store, facts = rebuilt(spark, tmp_path)
    assert [f[0] for f in facts] == ["A"]
    assert [r["name"] for r in store.read_cities().collect()] == ["A"]
    assert sorted((r["source_table"][:14], r["pos"], r["reason"]) for r in store.read_quarantine().collect()) == [
        (f"today_2026040{day}", 1, "bad_value") for day in range(2, 6)]


def test_loading_again_adds_nothing_and_no_file_is_no_error(spark, tmp_path):
    (tmp_path / "files").mkdir()
    assert rebuilt(spark, tmp_path)[1] == []
    write(tmp_path / "files", "today_20260401.csv", "A,,1.0,1.0,2026-04-01T01:00:00+00:00,5.0,,60,,")
    assert len(rebuilt(spark, tmp_path)[1]) == len(rebuilt(spark, tmp_path)[1]) == 1
