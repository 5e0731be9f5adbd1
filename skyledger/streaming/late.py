"""Ingest of documents that arrive in any order.

The store ends as if every document had arrived in time: the earliest fetch of an observation gives
its fact, and the latest fetch of a city its coordinates, whatever arrived first.  To tell,
the store keeps with each fact and city the fetch that it comes from.  A fact from a later fetch
is replaced when an earlier one turns up, by rewriting only the dates concerned.  Facts and cities
without a known fetch come from other loads: such facts stay, such cities take the next coordinates.

Every step takes the lower or higher of two fetches, so batches can be cut, repeated and
stopped anywhere without a change to the outcome.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.operators.checks import check_load
from skyledger.operators.flatten import current_readings, parse_current_documents
from skyledger.plans.store import CITY_COLUMNS, FETCH, FETCH_SCHEMA, WeatherStore
from skyledger.streaming.ingest import on_fetch_day, quarantine_failing
from skyledger.tables import CITIES_SCHEMA

SOURCE, KIND = "openweather", "current"


def _fetch(rows: DataFrame):
    return F.struct(*[rows[c] for c in FETCH])


def newest_places(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Per named city the place of its latest reading, unless a later fetch already set it."""
    named = readings.where(F.col("name").isNotNull()).select(*merge.CITY_KEY, "lat", "lon", *FETCH)
    latest = merge.first_per_key(named, merge.CITY_KEY, list(FETCH), latest=True)
    known = stored.where(F.col("doc_id").isNotNull())
    newer = merge.city_key_match(latest, known) & (_fetch(known) > _fetch(latest))
    return latest.join(known, newer, "left_anti")


def earliest_facts(stored: DataFrame, dimension: DataFrame, readings: DataFrame) -> DataFrame:
    """Fact rows of the earliest reading per fact key, unless the stored fact is as early or of another load."""
    cities = dimension.select("city_id", *merge.CITY_KEY)
    known = stored.where((F.col("source") == SOURCE) & (F.col("kind") == KIND)).join(cities, "city_id")
    firsts = merge.dedup_fact_keys(merge.lookup_city(readings, dimension), list(FETCH))
    kept = known["doc_id"].isNull() | (_fetch(known) <= _fetch(firsts))
    same = merge.city_key_match(firsts, known) & (firsts["ts"] == known["ts"])
    fresh = firsts.join(known, same & kept, "left_anti")
    return merge.fact_rows(fresh, SOURCE, KIND, keep=list(FETCH))


def ingest_any_order(store: WeatherStore, docs: DataFrame, tz: str = "UTC") -> None:
    """Load one micro-batch of current documents, which may be older than what is stored."""
    parsed = parse_current_documents(docs).drop("raw_json").persist()
    try:
        quarantine_failing(store, parsed, "late_file_ingest")
        run = uuid.uuid4().hex[:12]
        readings = store.stage(current_readings(parsed).dropDuplicates(["doc_id"]), f"readings-{run}")
    finally:
        parsed.unpersist()

    stored = store.read_cities(with_fetch=True)
    places = newest_places(stored, readings)
    snapshot = store.write_cities(merge.upsert_cities(stored, places, values=["lat", "lon", *FETCH]))
    dimension = store.spark.read.schema(f"{CITIES_SCHEMA}, {FETCH_SCHEMA}").parquet(snapshot)

    candidates = readings.where(F.col("name").isNotNull() & on_fetch_day(tz))
    span = candidates.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    known = store.read_facts_between(span["lo"] or 0, (span["hi"] or 0) + 1, with_fetch=True)
    facts = store.stage(earliest_facts(known, dimension, candidates), f"facts-{run}")
    replacing = facts.join(known.where(F.col("doc_id").isNotNull()), ["id", "ts"], "left_semi")
    taken = store.read_facts().select("id", "ts").join(replacing, ["id", "ts"], "left_anti")
    check_load(dimension.select(*CITY_COLUMNS), stored.select(*CITY_COLUMNS), facts, taken)

    # Which facts replace others is fixed before the table changes.
    replacing = store.stage(replacing, f"replacing-{run}")
    store.publish_snapshot(snapshot)
    store.append_facts(facts.join(replacing, "id", "left_anti"))
    store.replace_facts(replacing)


# Reference SQL (DuckDB dialect): what the ingest adds to the stored tables, with each city's last place.
def _reference_sql() -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL
    from skyledger.plans.loads import INCREMENTAL_INGEST_SQL

    return f"""
WITH places AS (
  SELECT name, country, arg_max(struct_pack(lat := lat, lon := lon), (fetched_at, doc_id)) AS at
  FROM ({STAGE_CURRENT_SQL}) WHERE name IS NOT NULL GROUP BY ALL
)
SELECT f.*, p.at.lat AS lat, p.at.lon AS lon
FROM ({INCREMENTAL_INGEST_SQL}) f JOIN places p ON f.name = p.name AND f.country IS NOT DISTINCT FROM p.country
"""


LATE_FILE_INGEST_SQL = _reference_sql()
