"""Compare landed readings with stored facts: trace each reading, and correct stored values.

Readings and facts meet on (name, country, ts), a NULL country being one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import CITY_KEY
from skyledger.tables import PAYLOAD_TYPE

MEASURES = ["temp", "feels_like", "humidity", "wind_speed", "description"]


def _same_reading(left: DataFrame, right: DataFrame) -> Column:
    return (left["name"] == right["name"]) & left["country"].eqNullSafe(right["country"]) & (left["ts"] == right["ts"])


def load_reconciliation(unloadable: DataFrame, current: DataFrame, history: DataFrame,
                        facts: DataFrame, cities: DataFrame) -> DataFrame:
    """Every landed reading with its stored fact, or the cause why it has none.

    `unloadable` lists documents that cannot be loaded (source_table, doc_id); `current`
    and `history` are the staged readings.  `fate` is the first that applies: unloadable,
    no_name, no_time, stored, other_day (a current reading of another UTC date than its
    fetch, which daily loads skip) or missing.
    """
    other_day = F.to_date("ts") != F.to_date("fetched_at")
    shared = ["doc_id", "name", "country", "ts"]
    readings = current.select(
        F.lit("current_docs").alias("source_table"), F.lit(None).cast("int").alias("pos"), *shared,
        other_day.alias("other_day"),
    ).unionByName(history.select(F.lit("series_docs").alias("source_table"), "pos", *shared,
                                 F.lit(False).alias("other_day")))
    table = F.when((F.col("source") == "openweather") & (F.col("kind") == "current"), "current_docs").when(
        (F.col("source") == "bootstrap") & (F.col("kind") == "forecast"), "series_docs")
    stored = (
        facts.select("id", "city_id", "ts", table.alias("source_table")).where(F.col("source_table").isNotNull())
        .join(cities.select("city_id", *CITY_KEY), "city_id")
        .groupBy("source_table", *CITY_KEY, "ts").agg(F.min("id").alias("fact_id"))
    )
    same = _same_reading(readings, stored) & (readings["source_table"] == stored["source_table"])
    fate = (
        F.when(F.col("name").isNull(), "no_name").when(F.col("ts").isNull(), "no_time")
        .when(F.col("fact_id").isNotNull(), "stored").when(F.col("other_day"), "other_day").otherwise("missing")
    )
    traced = readings.join(stored, same, "left").select(readings["*"], stored["fact_id"])
    traced = traced.select("source_table", "doc_id", "pos", "name", "country", "ts", fate.alias("fate"), "fact_id")
    listed = unloadable.select("source_table", "doc_id", F.lit("unloadable").alias("fate"))
    return traced.unionByName(listed, allowMissingColumns=True)


def latest_measures(readings: DataFrame) -> DataFrame:
    """Per (name, country, ts), each measure's value from the latest reading that has one."""
    def latest(measure: str) -> Column:
        value = F.when(F.col(measure).isNotNull(), F.struct("fetched_at", "doc_id", measure))
        return F.max(value).getField(measure).alias(measure)

    named = readings.where(F.col("name").isNotNull() & F.col("ts").isNotNull())
    return named.groupBy(*CITY_KEY, "ts").agg(*[latest(m) for m in MEASURES])


def _corrected_payload(old: Column) -> Column:
    """`old` with the new measures that are not NULL; parts missing for them are added."""
    main, wind, weather = old.getField("main"), old.getField("wind"), old.getField("weather")
    new_main = F.struct(*[F.coalesce(F.col(m), main.getField(m)).alias(m) for m in ("temp", "feels_like", "humidity")])
    has_main = main.isNotNull() | F.coalesce(*[F.col(m).cast("double") for m in ("temp", "feels_like", "humidity")]).isNotNull()
    first = F.array(F.struct(F.col("description").alias("description")))
    rest = F.when(F.size(weather) > 1, F.slice(weather, 2, F.greatest(F.size(weather), F.lit(1))))
    return F.struct(
        old.getField("dt").alias("dt"),
        F.when(has_main, new_main).alias("main"),
        F.when(F.col("wind_speed").isNotNull(), F.struct(F.col("wind_speed").alias("speed"))).otherwise(wind).alias("wind"),
        F.when(F.col("description").isNull(), weather).when(rest.isNotNull(), F.concat(first, rest))
        .otherwise(first).alias("weather"),
    ).cast(PAYLOAD_TYPE)


def reading_corrections_to_apply(facts: DataFrame, cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Stored observations whose measures the source later corrected, with old and new payload.

    Facts under every id of a repeated city are corrected alike.  A measure that no reading
    gives keeps its stored value, so correcting twice changes nothing.
    """
    observed = facts.where((F.col("source") == "openweather") & (F.col("kind") == "current")).select(
        "id", "city_id", "ts", F.col("payload").alias("old_payload")
    ).join(cities.select("city_id", *CITY_KEY), "city_id")
    latest = latest_measures(readings)
    both = observed.join(latest, _same_reading(observed, latest)).select(
        "id", "city_id", observed["ts"], "old_payload", *MEASURES)
    old = F.col("old_payload")
    stored = {
        **{m: old.getField("main").getField(m) for m in ("temp", "feels_like", "humidity")},
        "wind_speed": old.getField("wind").getField("speed"),
        "description": F.get(old.getField("weather"), 0).getField("description"),
    }
    changed = F.lit(False)
    for measure, value in stored.items():
        changed = changed | (F.col(measure).isNotNull() & ~F.col(measure).eqNullSafe(value))
    return both.where(changed).select("id", "city_id", "ts", "old_payload", _corrected_payload(old).alias("payload"))


def apply_corrections(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """The fact table with corrected payloads; all other facts stay as they are."""
    new = corrections.select("id", F.col("payload").alias("new_payload"))
    return facts.join(new, "id", "left").withColumn("payload", F.coalesce("new_payload", "payload")).drop("new_payload")


def _reconciliation_sql() -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL, STAGE_HISTORY_SQL, VALIDATE_DOCUMENTS_SQL

    return f"""
WITH cur AS ({STAGE_CURRENT_SQL}), hist AS ({STAGE_HISTORY_SQL}), bad AS ({VALIDATE_DOCUMENTS_SQL}),
r AS (
  SELECT 'current_docs' AS source_table, doc_id, CAST(NULL AS INTEGER) AS pos, name, country, ts,
         CAST(ts AS DATE) <> CAST(timezone('UTC', fetched_at) AS DATE) AS other_day, 'openweather' AS source, 'current' AS kind
  FROM cur
  UNION ALL
  SELECT 'series_docs', doc_id, pos, name, country, ts, false, 'bootstrap', 'forecast' FROM hist
), traced AS (
  SELECT r.*, (SELECT min(f.id) FROM weather_raw f JOIN cities c ON f.city_id = c.city_id
               WHERE f.source = r.source AND f.kind = r.kind AND timezone('UTC', f.ts) = r.ts
                 AND c.name = r.name AND c.country IS NOT DISTINCT FROM r.country) AS fact_id
  FROM r
)
SELECT source_table, doc_id, pos, name, country, ts,
       CASE WHEN name IS NULL THEN 'no_name' WHEN ts IS NULL THEN 'no_time' WHEN fact_id IS NOT NULL THEN 'stored'
            WHEN other_day THEN 'other_day' ELSE 'missing' END AS fate, fact_id
FROM traced
UNION ALL
SELECT source_table, doc_id, NULL, NULL, NULL, NULL, 'unloadable', NULL FROM bad
WHERE source_table = 'current_docs' OR doc_id IN (SELECT doc_id FROM series_docs WHERE kind = 'init')
"""


# Reference SQL (DuckDB dialect) for the reconciliation of all landed readings.
LOAD_RECONCILIATION_SQL = _reconciliation_sql()
