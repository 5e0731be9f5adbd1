"""Time-window filters and table constraint checks."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_bounds_micros(as_of: dt.date, tz: str = "UTC") -> tuple[int, int]:
    """UTC epoch microseconds of `as_of` 00:00 and the next day's 00:00 in zone `tz`."""
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(as_of, dt.time(0), zone)
    end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(0), zone)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    one = dt.timedelta(microseconds=1)
    return (start - epoch) // one, (end - epoch) // one


def in_local_day(ts: Column, as_of: dt.date, tz: str = "UTC") -> Column:
    """`ts` lies in [as_of 00:00, next day 00:00) of zone `tz`.

    Written as a range on literal instants so Parquet scans can skip row groups.
    """
    start, end = day_bounds_micros(as_of, tz)
    return (ts >= F.timestamp_micros(F.lit(start))) & (ts < F.timestamp_micros(F.lit(end)))


def today_filter(readings: DataFrame, as_of: dt.date | None = None, tz: str = "UTC") -> DataFrame:
    """Readings dated on the processing day `as_of` (default: today in `tz`)."""
    if as_of is None:
        as_of = dt.datetime.now(ZoneInfo(tz)).date()
    return readings.where(in_local_day(F.col("ts"), as_of, tz))


def _duplicated_keys(df: DataFrame, keys: list[str], row_id: str) -> DataFrame:
    """Ids of rows whose key (NULL equal to NULL) occurs more than once.

    Counting is an aggregate (combined map-side); only the repeated keys are joined
    back, null-safely, to list their rows.
    """
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    d = dup.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(d[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(d, cond, "left_semi").select(F.col(row_id).alias("row_id"))


def constraint_violations(cities: DataFrame, facts: DataFrame) -> DataFrame:
    """Every row of the dimension and fact tables that breaks a declared constraint.

    One row per (table_name, rule, row_id); row_id is city_id or the fact id.
    """
    def tag(df: DataFrame, table: str, rule: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "row_id")

    c = cities.select("city_id", "name", "country")
    f = facts.select("id", "city_id", "ts", "source", "kind", F.col("payload").isNull().alias("_pnull"))
    parts = [
        tag(c.where(F.col("name").isNull()).select(F.col("city_id").alias("row_id")), "cities", "name_null"),
        tag(_duplicated_keys(c, ["city_id"], "city_id"), "cities", "pk_duplicate"),
        tag(_duplicated_keys(c, ["name", "country"], "city_id"), "cities", "unique_name_country"),
        tag(f.where(F.col("ts").isNull()).select(F.col("id").alias("row_id")), "weather_raw", "ts_null"),
        tag(f.where(F.col("kind").isNull()).select(F.col("id").alias("row_id")), "weather_raw", "kind_null"),
        tag(f.where(F.col("_pnull")).select(F.col("id").alias("row_id")), "weather_raw", "payload_null"),
        tag(_duplicated_keys(f, ["id"], "id"), "weather_raw", "pk_duplicate"),
        tag(_duplicated_keys(f, ["city_id", "ts", "source", "kind"], "id"), "weather_raw", "unique_fact_key"),
        tag(
            f.where(F.col("city_id").isNotNull())
            .join(c.select("city_id"), "city_id", "left_anti")
            .select(F.col("id").alias("row_id")),
            "weather_raw",
            "orphan_city",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


class ConstraintError(ValueError):
    """A load would break a table constraint; nothing has been written."""


def check_load(new_dimension: DataFrame, stored_dimension: DataFrame, new_facts: DataFrame,
               stored_fact_ids: DataFrame | None) -> None:
    """Reject a load whose results would break a constraint, before anything is written.

    Only what the load adds is checked, so rows already stored (even dirty ones)
    never block a load: new cities need a name and an id unused by any other row;
    new facts need ts, kind and payload, a unique natural key, an id unused by any
    stored or new fact, and a city present in the new dimension.  All checks run
    as one Spark job.  The stored-id probe scans only the `id` column of the fact
    table and hashes the (small) set of new ids, so the large side is never
    shuffled; pass `stored_fact_ids=None` to skip it.
    """
    def tag(df: DataFrame, problem: str) -> DataFrame:
        return df.select(F.lit(problem).alias("problem"))

    added = new_dimension.join(stored_dimension.select("city_id"), "city_id", "left_anti")
    repeated = new_dimension.groupBy("city_id").count().where(F.col("count") > 1).join(
        stored_dimension.groupBy("city_id").agg(F.count("*").alias("stored")), "city_id", "left")
    parts = [
        tag(added.where(F.col("name").isNull()), "new city without name"),
        tag(repeated.where(F.col("count") > F.coalesce("stored", F.lit(0))), "city_id repeated"),
        tag(new_facts.groupBy("name", "country", "ts", "source", "kind").count().where(F.col("count") > 1),
            "fact key repeated"),
        tag(new_facts.groupBy("id").count().where(F.col("count") > 1), "fact id repeated"),
        tag(new_facts.where(F.col("ts").isNull() | F.col("kind").isNull() | F.col("payload").isNull()),
            "fact with NULL ts, kind or payload"),
        tag(new_facts.join(new_dimension.select("city_id"), "city_id", "left_anti"), "fact without city"),
    ]
    if stored_fact_ids is not None:
        clash = stored_fact_ids.select("id").join(new_facts.select("id"), "id", "left_semi")
        parts.append(tag(clash, "fact id already stored"))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    problems = sorted(r["problem"] for r in found.distinct().collect())
    if problems:
        raise ConstraintError("load rejected: " + ", ".join(problems))


# Reference SQL (DuckDB dialect) for constraint_violations over the stored tables.
CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'cities' AS table_name, 'name_null' AS rule, city_id AS row_id FROM cities WHERE name IS NULL
  UNION ALL
  SELECT 'cities', 'pk_duplicate', city_id FROM cities
    WHERE city_id IN (SELECT city_id FROM cities GROUP BY city_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'cities', 'unique_name_country', c.city_id FROM cities c JOIN (
    SELECT name, country FROM cities GROUP BY name, country HAVING count(*) > 1
  ) d ON c.name IS NOT DISTINCT FROM d.name AND c.country IS NOT DISTINCT FROM d.country
  UNION ALL
  SELECT 'weather_raw', 'ts_null', id FROM weather_raw WHERE ts IS NULL
  UNION ALL
  SELECT 'weather_raw', 'kind_null', id FROM weather_raw WHERE kind IS NULL
  UNION ALL
  SELECT 'weather_raw', 'payload_null', id FROM weather_raw WHERE payload IS NULL
  UNION ALL
  SELECT 'weather_raw', 'pk_duplicate', id FROM weather_raw
    WHERE id IN (SELECT id FROM weather_raw GROUP BY id HAVING count(*) > 1)
  UNION ALL
  SELECT 'weather_raw', 'unique_fact_key', f.id FROM weather_raw f JOIN (
    SELECT city_id, ts, source, kind FROM weather_raw GROUP BY ALL HAVING count(*) > 1
  ) d ON f.city_id IS NOT DISTINCT FROM d.city_id AND f.ts IS NOT DISTINCT FROM d.ts
     AND f.source IS NOT DISTINCT FROM d.source AND f.kind IS NOT DISTINCT FROM d.kind
  UNION ALL
  SELECT 'weather_raw', 'orphan_city', id FROM weather_raw
    WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM cities WHERE city_id IS NOT NULL)
)
"""


def _today_filter_sql() -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL

    return (f"SELECT * FROM ({STAGE_CURRENT_SQL}) "
            "WHERE ts >= TIMESTAMP '2026-04-15' AND ts < TIMESTAMP '2026-04-16'")


# Reference SQL (DuckDB dialect) of the staged readings dated 2026-04-15 in UTC.
TODAY_FILTER_SQL = _today_filter_sql()
