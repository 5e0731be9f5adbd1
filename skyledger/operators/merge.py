"""Keyed merges behind the loads: city dimension upsert and first-load-wins facts.

City key: (name, country), exact text, with NULL country being one key value.
Fact key: (city, ts, source, kind).  All "pick one row per key" steps are
`groupBy` + `min_by`/`max_by` aggregates, which Spark combines map-side before
the shuffle, so a city holding a large share of the rows does not pile up in one
task.  Joins on the city key use null-safe equality, which Spark still plans as
a hash/sort-merge equi-join (never a nested loop).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.ids import city_id as city_id_of
from skyledger.functions.ids import fact_id as fact_id_of
from skyledger.functions.ids import key_id_sql
from skyledger.tables import PAYLOAD_TYPE

CITY_KEY = ["name", "country"]


def city_key_match(left: DataFrame, right: DataFrame) -> Column:
    """Exact name equality and null-safe country equality."""
    return (left["name"] == right["name"]) & left["country"].eqNullSafe(right["country"])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = False
) -> DataFrame:
    """Keep one row per key: the lowest (or with `latest`, highest) by `order`.

    Written as an aggregate so the choice is combined map-side; the result does
    not depend on partitioning or input order as long as `order` is unique per key.
    """
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if latest else F.min_by
    agg = df.groupBy(*keys).agg(pick(F.struct(*rest), F.struct(*order)).alias("_row"))
    return agg.select(*keys, *[F.col("_row").getField(c).alias(c) for c in rest])


def distinct_cities(readings: DataFrame) -> DataFrame:
    """Distinct (name, country, lat, lon) of named readings; NULL equals NULL."""
    return (
        readings.where(F.col("name").isNotNull())
        .select("name", "country", "lat", "lon")
        .distinct()
    )


def latest_city_coords(readings: DataFrame, order: Sequence[str]) -> DataFrame:
    """Per named city key, the coordinates of its latest reading by `order` (NULLs kept)."""
    named = readings.where(F.col("name").isNotNull()).select(*CITY_KEY, "lat", "lon", *order)
    return first_per_key(named, CITY_KEY, order, latest=True).select(*CITY_KEY, "lat", "lon")


def upsert_cities(stored: DataFrame, batch: DataFrame, values: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """Merge one row per batch city key into the stored dimension.

    Stored rows keep their city_id; where their key is in the batch, `values`
    take the batch's (every stored row of a repeated key is updated).
    Batch keys without a stored row are inserted with an id derived from the key.
    Applying the same batch twice gives the same dimension.
    """
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in (*CITY_KEY, *values)])
    s = stored.select("city_id", *CITY_KEY, *values, F.lit(True).alias("is_stored"))
    both = s.join(b, (s["name"] == b["b_name"]) & s["country"].eqNullSafe(b["b_country"]), "full")
    is_stored, in_batch = F.col("is_stored").isNotNull(), F.col("b_name").isNotNull()
    new_id = city_id_of(F.col("b_name"), F.col("b_country"))
    return both.select(
        F.when(is_stored, F.col("city_id")).otherwise(new_id).alias("city_id"),
        *[F.when(is_stored, F.col(c)).otherwise(F.col(f"b_{c}")).alias(c) for c in CITY_KEY],
        *[F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(c)).alias(c) for c in values],
    )


def city_lookup_table(dimension: DataFrame) -> DataFrame:
    """One city_id per city key: the lowest, so a repeated key multiplies nothing."""
    return dimension.groupBy(*CITY_KEY).agg(F.min("city_id").alias("city_id"))


def lookup_city(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach the city_id to each named reading (inner join; NULL names fall out)."""
    keys = city_lookup_table(dimension)
    r = readings.where(F.col("name").isNotNull())
    joined = r.join(keys, city_key_match(r, keys), "inner")
    return joined.select(r["*"], keys["city_id"])


def dedup_fact_keys(rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ("name", "country", "ts")) -> DataFrame:
    """Collapse repeated fact keys inside one batch, keeping the earliest by `order`."""
    return first_per_key(rows, list(keys), order, latest=False)


def stored_fact_keys(facts: DataFrame, dimension: DataFrame, source: str, kind: str) -> DataFrame:
    """(name, country, ts) of stored facts with these tags, via every id of a city key.

    Stored rows with a NULL source never match a tag.
    """
    f = facts.where((F.col("source") == source) & (F.col("kind") == kind)).select("city_id", "ts")
    d = dimension.select("city_id", *CITY_KEY)
    return f.join(d, "city_id").select(*CITY_KEY, "ts")


def new_facts_anti_join(candidates: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Candidates whose (name, country, ts) is not already stored."""
    s = stored_keys.select(
        F.col("name").alias("s_name"), F.col("country").alias("s_country"), F.col("ts").alias("s_ts")
    )
    cond = (
        (candidates["name"] == s["s_name"])
        & candidates["country"].eqNullSafe(s["s_country"])
        & (candidates["ts"] == s["s_ts"])
    )
    return candidates.join(s, cond, "left_anti")


def payload_dt(ts: Column) -> Column:
    """Epoch seconds of `ts`, rounded to the nearest second with halves to even."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.bround(seconds, 0).cast("bigint")


def payload_of(reading_cols: dict[str, Column] | None = None) -> Column:
    """The stored fact payload built from flat reading columns.

    NULL measures stay NULL inside the struct; `weather` always holds one element.
    """
    c = reading_cols or {}
    def g(k: str) -> Column:
        return c.get(k, F.col(k))

    payload = F.struct(
        payload_dt(g("ts")).alias("dt"),
        F.struct(
            g("temp").cast("double").alias("temp"),
            g("feels_like").cast("double").alias("feels_like"),
            g("humidity").cast("int").alias("humidity"),
        ).alias("main"),
        F.struct(g("wind_speed").cast("double").alias("speed")).alias("wind"),
        F.array(F.struct(g("description").cast("string").alias("description"))).alias("weather"),
    )
    return payload.cast(PAYLOAD_TYPE)


def build_payload(readings: DataFrame, source: str = "openweather", kind: str = "current") -> DataFrame:
    """Payload and provenance tags for readings with a time."""
    return readings.where(F.col("ts").isNotNull()).select(
        "doc_id",
        "ts",
        F.lit(source).alias("source"),
        F.lit(kind).alias("kind"),
        payload_of().alias("payload"),
    )


def fact_rows(rows: DataFrame, source: str, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """Fact-table rows (with natural key, id and the columns `keep`) from deduplicated, looked-up readings."""
    src, knd = F.lit(source), F.lit(kind)
    return rows.select(
        "name",
        "country",
        "ts",
        src.alias("source"),
        knd.alias("kind"),
        fact_id_of(F.col("name"), F.col("country"), F.col("ts"), src, knd).alias("id"),
        payload_of().alias("payload"),
        "city_id",
        *keep,
    )


def _on_staged(sql: str) -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL

    return f"WITH staged AS ({STAGE_CURRENT_SQL})\nSELECT * FROM (\n{sql}\n)"


_CITY_ID_SQL = key_id_sql("city", "name", "country")
_FACT_ID_SQL = key_id_sql("fact", "name", "country", "CAST(epoch_us(ts) AS VARCHAR)", "source", "kind")
_PAYLOAD_SQL = (
    "struct_pack(dt := CAST(round_even(CAST(epoch_us(ts) AS DECIMAL(20,0)) / 1000000, 0) AS BIGINT), "
    "main := struct_pack(temp := temp, feels_like := feels_like, humidity := humidity), "
    "wind := struct_pack(speed := wind_speed), weather := [struct_pack(description := description)])"
)

# Reference SQL (DuckDB dialect) for the keyed merges, over the staged current
# readings of all documents and the stored tables.
DISTINCT_CITIES_SQL = _on_staged(
    "SELECT DISTINCT name, country, lat, lon FROM staged WHERE name IS NOT NULL"
)

_UPSERTED_DIMENSION = f"""
batch AS (
  SELECT name, country, arg_max_null(struct_pack(lat := lat, lon := lon), (fetched_at, doc_id)) AS c
  FROM staged WHERE name IS NOT NULL GROUP BY name, country
), dimension AS (
  SELECT s.city_id, s.name, s.country,
         CASE WHEN b.name IS NULL THEN s.lat ELSE b.c.lat END AS lat,
         CASE WHEN b.name IS NULL THEN s.lon ELSE b.c.lon END AS lon
  FROM cities s LEFT JOIN batch b ON s.name = b.name AND s.country IS NOT DISTINCT FROM b.country
  UNION ALL
  SELECT {_CITY_ID_SQL} AS city_id, name, country, c.lat, c.lon FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM cities s WHERE s.name = b.name AND s.country IS NOT DISTINCT FROM b.country)
)"""

UPSERT_CITIES_SQL = _on_staged(f"WITH {_UPSERTED_DIMENSION}\nSELECT * FROM dimension")

LOOKUP_CITY_SQL = _on_staged(f"""
WITH {_UPSERTED_DIMENSION}, keys AS (
  SELECT name, country, min(city_id) AS city_id FROM dimension GROUP BY name, country
)
SELECT r.doc_id, k.city_id, r.name, r.country, r.ts
FROM staged r JOIN keys k ON r.name = k.name AND r.country IS NOT DISTINCT FROM k.country
""")

_FIRSTS = """
firsts AS (
  SELECT name, country, ts, arg_min(doc_id, (fetched_at, doc_id)) AS doc_id
  FROM staged WHERE name IS NOT NULL AND ts IS NOT NULL GROUP BY name, country, ts
)"""

DEDUP_FACT_KEYS_SQL = _on_staged(f"WITH {_FIRSTS}\nSELECT * FROM firsts")

_NOT_STORED = """
NOT EXISTS (
  SELECT 1 FROM weather_raw w JOIN cities c ON w.city_id = c.city_id
  WHERE w.source = 'openweather' AND w.kind = 'current' AND w.ts = f.ts
    AND c.name = f.name AND c.country IS NOT DISTINCT FROM f.country
)"""

NEW_FACTS_ANTI_JOIN_SQL = _on_staged(f"WITH {_FIRSTS}\nSELECT * FROM firsts f WHERE {_NOT_STORED}")

INSERT_NEW_FACTS_SQL = _on_staged(f"""
WITH {_FIRSTS}, fresh AS (
  SELECT r.*, 'openweather' AS source, 'current' AS kind
  FROM firsts f JOIN staged r USING (doc_id) WHERE {_NOT_STORED}
)
SELECT name, country, ts, source, kind, {_FACT_ID_SQL} AS id, {_PAYLOAD_SQL} AS payload FROM fresh
""")

BUILD_PAYLOAD_SQL = _on_staged(
    f"SELECT doc_id, ts, 'openweather' AS source, 'current' AS kind, {_PAYLOAD_SQL} AS payload "
    "FROM staged WHERE ts IS NOT NULL"
)

SURROGATE_IDS_SQL = _on_staged(f"""
SELECT 'city' AS kind, name, country, CAST(NULL AS TIMESTAMP) AS ts, {_CITY_ID_SQL} AS id
FROM (SELECT DISTINCT name, country FROM staged WHERE name IS NOT NULL)
UNION ALL
SELECT 'fact', name, country, ts, {key_id_sql("fact", "name", "country", "CAST(epoch_us(ts) AS VARCHAR)", "'openweather'", "'current'")}
FROM (SELECT DISTINCT name, country, ts FROM staged WHERE name IS NOT NULL AND ts IS NOT NULL)
""")
