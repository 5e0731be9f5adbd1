"""Reports on and repair of repeated city keys in the stored dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import first_per_key


def null_country_duplicates(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Names stored as several NULL-country cities, and the facts they hold."""
    nulls = cities.where(F.col("country").isNull()).select("city_id", "name")
    names = nulls.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("city_id").alias("min_city_id")
    ).where(F.col("n_ids") >= 2)
    ids = nulls.join(names.select("name"), "name")
    f = facts.select("city_id", "ts", "source", "kind").join(ids, "city_id")
    fagg = f.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct(F.struct("ts", "source", "kind")).alias("n_distinct_facts"),
    )
    out = names.join(fagg, "name", "left")
    return out.select(
        "name", "n_ids", "min_city_id",
        F.coalesce("n_facts", F.lit(0)).alias("n_facts"),
        F.coalesce("n_distinct_facts", F.lit(0)).alias("n_distinct_facts"),
    )


def duplicate_city_map(cities: DataFrame) -> DataFrame:
    """(city_id, kept_id) for every city whose key is repeated; kept_id is the lowest id."""
    keep = cities.groupBy("name", "country").agg(
        F.min("city_id").alias("kept_id"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 1)
    cond = (cities["name"] == keep["name"]) & cities["country"].eqNullSafe(keep["country"])
    return cities.join(keep, cond).select(cities["city_id"], keep["kept_id"])


def merge_duplicate_cities(cities: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold repeated (name, country) cities into the lowest city_id.

    Returns (repaired dimension, repaired facts).  Facts of folded ids move to the
    kept id; if that repeats a (city_id, ts, source, kind) key, NULLs as values,
    the fact with the lowest id stays.  Facts of untouched cities are unchanged,
    and repairing twice equals repairing once.
    """
    mapping = duplicate_city_map(cities)
    kept_dim = cities.join(
        mapping.where(F.col("city_id") != F.col("kept_id")).select("city_id"), "city_id", "left_anti"
    )
    moved = facts.join(mapping, "city_id", "left")
    touched = moved.where(F.col("kept_id").isNotNull()).withColumn("city_id", F.col("kept_id")).drop("kept_id")
    untouched = moved.where(F.col("kept_id").isNull()).drop("kept_id")
    folded = first_per_key(touched, ["city_id", "ts", "source", "kind"], ["id"])
    repaired = untouched.unionByName(folded.select(*facts.columns))
    return kept_dim, repaired.select(*facts.columns)


# Reference SQL (DuckDB dialect) for null_country_duplicates.
NULL_COUNTRY_DUPLICATES_SQL = """
WITH n AS (
  SELECT name, count(*) AS n_ids, min(city_id) AS min_city_id
  FROM cities WHERE country IS NULL GROUP BY name HAVING count(*) >= 2
), ids AS (
  SELECT c.city_id, c.name FROM cities c JOIN n USING (name) WHERE c.country IS NULL
), f AS (
  SELECT ids.name, count(*) AS n_facts,
         count(DISTINCT (w.ts, coalesce(w.source, chr(0)), w.kind)) AS n_distinct_facts
  FROM weather_raw w JOIN ids USING (city_id) GROUP BY ids.name
)
SELECT n.name, n.n_ids, n.min_city_id, coalesce(f.n_facts, 0) AS n_facts,
       coalesce(f.n_distinct_facts, 0) AS n_distinct_facts
FROM n LEFT JOIN f USING (name)
"""


# Reference SQL (DuckDB dialect) for the repaired fact table of merge_duplicate_cities.
MERGE_DUPLICATE_CITIES_SQL = """
WITH keep AS (
  SELECT name, country, min(city_id) AS kept_id FROM cities GROUP BY name, country HAVING count(*) > 1
), m AS (
  SELECT c.city_id, k.kept_id FROM cities c
  JOIN keep k ON c.name = k.name AND c.country IS NOT DISTINCT FROM k.country
), moved AS (
  SELECT w.*, m.kept_id FROM weather_raw w LEFT JOIN m USING (city_id)
), folded AS (
  SELECT id, kept_id AS city_id, ts, source, kind, payload,
         row_number() OVER (PARTITION BY kept_id, ts, source, kind ORDER BY id) AS r
  FROM moved WHERE kept_id IS NOT NULL
)
SELECT id, city_id, ts, source, kind, payload FROM moved WHERE kept_id IS NULL
UNION ALL
SELECT id, city_id, ts, source, kind, payload FROM folded WHERE r = 1
"""
