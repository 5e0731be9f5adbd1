"""Validate and flatten landed documents into typed readings.

One projection per document computes both its typed fields and its failure
reason, so validation costs no extra pass or join: loadable documents become
readings, failing ones become quarantine rows.  Re-delivered copies (same
doc_id, identical values) are collapsed after parsing, on the narrow typed rows
rather than on the raw JSON text, which keeps the dedup shuffle small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_docs import (
    CITY_HEADER_SCHEMA,
    CURRENT_BODY_SCHEMA,
    SERIES_BODY_SCHEMA,
    SERIES_ELEMENT_TYPE,
    bad_integer_text,
    empty_to_null,
    epoch_seconds_to_ts,
    first_description,
    integer_from_text,
    is_json_object_text,
    is_single_json_value,
)

STAGED_CURRENT_COLUMNS = [
    "doc_id", "fetched_at", "name", "country", "lat", "lon", "ts",
    "temp", "feels_like", "humidity", "wind_speed", "description",
]
STAGED_SERIES_COLUMNS = [
    "doc_id", "pos", "fetched_at", "name", "country", "lat", "lon", "ts",
    "temp", "feels_like", "humidity", "wind_speed", "description",
]
FORECAST_EXTRA_COLUMNS = ["lead_hours", "temp_min", "temp_max", "pressure", "clouds", "pop", "rain_3h"]


def _current_reason(raw: Column, status: Column, body: Column) -> Column:
    return (
        F.when(status != 200, F.lit("http_error"))
        .when(~is_single_json_value(raw), F.lit("malformed"))
        .when(~is_json_object_text(raw), F.lit("not_object"))
        .when(bad_integer_text(body.getField("main").getField("humidity")), F.lit("bad_humidity"))
    )


def parse_current_documents(docs: DataFrame) -> DataFrame:
    """Parse current-weather documents: their columns plus `reason` and `body`.

    `reason` is NULL for a loadable document, else the first failed check:
    http_error, malformed, not_object or bad_humidity.
    """
    body = F.from_json(F.col("raw_json"), CURRENT_BODY_SCHEMA)
    parsed = docs.withColumn("body", body)
    return parsed.withColumn(
        "reason", _current_reason(F.col("raw_json"), F.col("http_status"), F.col("body"))
    )


def _reading_columns(keep: Sequence[str]) -> list[str | Column]:
    b = F.col("body")
    return [
        "doc_id",
        "fetched_at",
        *keep,
        empty_to_null(b.getField("name")).alias("name"),
        empty_to_null(b.getField("sys").getField("country")).alias("country"),
        b.getField("coord").getField("lat").alias("lat"),
        b.getField("coord").getField("lon").alias("lon"),
        epoch_seconds_to_ts(b.getField("dt")).alias("ts"),
        b.getField("main").getField("temp").alias("temp"),
        b.getField("main").getField("feels_like").alias("feels_like"),
        integer_from_text(b.getField("main").getField("humidity")).alias("humidity"),
        b.getField("wind").getField("speed").alias("wind_speed"),
        first_description(b.getField("weather")).alias("description"),
    ]


def current_readings(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed readings of parsed, loadable current documents (one per row)."""
    return parsed.where(F.col("reason").isNull()).select(*_reading_columns(keep))


def stage_current(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed reading per distinct loadable current document.

    `keep` names extra document columns to carry along (for example `city`).
    """
    # Failing documents leave after the copies do: a filter before that would parse each body again.
    rows = parse_current_documents(docs).select(*_reading_columns(keep), "reason").dropDuplicates(["doc_id"])
    return rows.where(F.col("reason").isNull()).drop("reason")


def _series_reason(raw: Column, body: Column) -> Column:
    city = body.getField("city")
    lst = body.getField("list")
    return (
        F.when(~is_single_json_value(raw), F.lit("malformed"))
        .when(~is_json_object_text(raw), F.lit("not_object"))
        .when(
            city.isNull() | (city == F.lit("{}")) | lst.isNull() | (F.size(lst) == 0),
            F.lit("empty_series"),
        )
        .when(F.exists(body.getField("texts"), lambda e: e.isNull()), F.lit("null_element"))
        .when(
            F.exists(lst, lambda e: bad_integer_text(e.getField("main").getField("humidity"))),
            F.lit("bad_humidity"),
        )
    )


def parse_series_documents(docs: DataFrame) -> DataFrame:
    """Parse series documents: their columns plus `reason` and `body`.

    `reason` is NULL for a loadable document, else the first failed check:
    malformed, not_object, empty_series, null_element or bad_humidity.
    """
    parsed = docs.withColumn("body", F.from_json(F.col("raw_json"), SERIES_BODY_SCHEMA))
    parsed = parsed.withColumn("body", F.struct(
        "body.city", F.col("body.list").alias("texts"),
        F.transform("body.list", lambda e: F.from_json(e, SERIES_ELEMENT_TYPE)).alias("list"),
    ))
    return parsed.withColumn("reason", _series_reason(F.col("raw_json"), F.col("body")))


def validate_documents(current_docs: DataFrame | None, series_docs: DataFrame | None) -> DataFrame:
    """Every distinct document that cannot be loaded, with the first failing check."""
    parts = []
    if current_docs is not None:
        parts.append(
            parse_current_documents(current_docs.select("doc_id", "http_status", "raw_json"))
            .where(F.col("reason").isNotNull())
            .select(F.lit("current_docs").alias("source_table"), "doc_id", "reason")
        )
    if series_docs is not None:
        parts.append(
            parse_series_documents(series_docs.select("doc_id", "raw_json"))
            .where(F.col("reason").isNotNull())
            .select(F.lit("series_docs").alias("source_table"), "doc_id", "reason")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source_table", "doc_id"])


def series_readings(parsed: DataFrame, forecast: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One typed reading per list element of parsed, loadable series documents."""
    # As in `stage_current`, failing documents leave after the copies do.
    docs = parsed.select(
        "doc_id",
        "fetched_at",
        *keep,
        F.from_json(F.col("body.city"), CITY_HEADER_SCHEMA).alias("hdr"),
        F.col("body.list").alias("list"),
        "reason",
    )
    docs = docs.dropDuplicates(["doc_id"]).where(F.col("reason").isNull())
    exploded = docs.select(
        "doc_id", "fetched_at", *keep, "hdr", F.posexplode("list").alias("pos", "e")
    )
    e = F.col("e")
    cols = [
        "doc_id",
        F.col("pos").cast("int").alias("pos"),
        "fetched_at",
        *keep,
        empty_to_null(F.col("hdr.name")).alias("name"),
        empty_to_null(F.col("hdr.country")).alias("country"),
        F.col("hdr.coord.lat").alias("lat"),
        F.col("hdr.coord.lon").alias("lon"),
        epoch_seconds_to_ts(e.getField("dt")).alias("ts"),
        e.getField("main").getField("temp").alias("temp"),
        e.getField("main").getField("feels_like").alias("feels_like"),
        integer_from_text(e.getField("main").getField("humidity")).alias("humidity"),
        e.getField("wind").getField("speed").alias("wind_speed"),
        first_description(e.getField("weather")).alias("description"),
    ]
    if forecast:
        cols += [
            e.getField("main").getField("temp_min").alias("temp_min"),
            e.getField("main").getField("temp_max").alias("temp_max"),
            e.getField("main").getField("pressure").try_cast("int").alias("pressure"),
            e.getField("clouds").getField("all").try_cast("int").alias("clouds"),
            e.getField("pop").alias("pop"),
            e.getField("rain").getField("3h").alias("rain_3h"),
        ]
    return exploded.select(*cols)


def stage_history(series_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Backfill (`init`) series documents flattened to one reading per list element."""
    init = series_docs.where(F.col("kind") == "init")
    return series_readings(parse_series_documents(init), forecast=False, keep=keep).select(
        *STAGED_SERIES_COLUMNS, *keep
    )


def stage_forecasts(series_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Forecast series documents flattened to one row per forecast reading.

    Adds the issue time (the fetch time) and the lead in hours from issue to target.
    """
    fc = series_docs.where(F.col("kind") == "forecast")
    rows = series_readings(parse_series_documents(fc), forecast=True, keep=keep)
    lead = (F.unix_micros("ts") - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return rows.select(
        "doc_id",
        "pos",
        F.col("fetched_at").alias("issued_at"),
        *keep,
        "name", "country", "lat", "lon", "ts",
        "temp", "feels_like", "humidity", "wind_speed", "description",
        lead.alias("lead_hours"),
        "temp_min", "temp_max", "pressure", "clouds", "pop", "rain_3h",
    )


# Reference SQL (DuckDB dialect, tables registered as views) stating what
# validation and staging return; the test suite checks the Spark jobs against it.
# A humidity value is acceptable when absent, JSON null, an integer literal, or
# a JSON string of an optional sign and digits.
_GOOD_HUMIDITY = (
    "({h} IS NULL OR json_type({h}) = 'NULL' OR regexp_full_match({h}, '-?[0-9]+') "
    "OR (json_type({h}) = 'VARCHAR' AND regexp_full_match(json_extract_string({h}, '$'), '[+-]?[0-9]+')))"
)
_NUMBER = "CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
_HUMIDITY = (
    "CASE WHEN json_type({h}) IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(CAST({h} AS VARCHAR) AS INTEGER) "
    "WHEN json_type({h}) = 'VARCHAR' THEN TRY_CAST(json_extract_string({h}, '$') AS INTEGER) END"
)


def _reading_sql(doc: str, prefix: str) -> str:
    """DuckDB select list of one reading's fields from JSON `doc` under `prefix`."""
    def num(p: str) -> str:
        return _NUMBER.format(doc=doc, path=f"{prefix}{p}")

    h = f"json_extract({doc}, '{prefix}.main.humidity')"
    ts = (f"CASE WHEN json_type({doc}, '{prefix}.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN "
          f"make_timestamp(CAST(round(CAST(json_extract({doc}, '{prefix}.dt') AS DOUBLE) * 1000000) AS BIGINT)) END")
    return ",\n  ".join([
        f"{ts} AS ts",
        f"{num('.main.temp')} AS temp",
        f"{num('.main.feels_like')} AS feels_like",
        f"{_HUMIDITY.format(h=h)} AS humidity",
        f"{num('.wind.speed')} AS wind_speed",
        f"nullif(json_extract_string({doc}, '{prefix}.weather[0].description'), '') AS description",
    ])


VALIDATE_DOCUMENTS_SQL = f"""
WITH c AS (
  SELECT doc_id, any_value(http_status) AS http_status, any_value(raw_json) AS raw
  FROM current_docs GROUP BY doc_id
), s AS (
  SELECT doc_id, any_value(raw_json) AS raw FROM series_docs GROUP BY doc_id
), checked AS (
  SELECT 'current_docs' AS source_table, doc_id,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT json_valid(raw) THEN 'malformed'
         WHEN json_type(raw) <> 'OBJECT' THEN 'not_object'
         WHEN NOT {_GOOD_HUMIDITY.format(h="json_extract(raw, '$.main.humidity')")} THEN 'bad_humidity'
    END AS reason
  FROM c
  UNION ALL
  SELECT 'series_docs', doc_id,
    CASE WHEN NOT json_valid(raw) THEN 'malformed'
         WHEN json_type(raw) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(raw, '$.city'), 'NULL') = 'NULL'
           OR (json_type(raw, '$.city') = 'OBJECT' AND len(json_keys(raw, '$.city')) = 0)
           OR coalesce(json_type(raw, '$.list'), 'NULL') <> 'ARRAY'
           OR json_array_length(raw, '$.list') = 0 THEN 'empty_series'
         WHEN list_contains(list_transform(json_extract(raw, '$.list[*]'), lambda e: json_type(e)), 'NULL')
           THEN 'null_element'
         WHEN NOT list_bool_and(list_transform(json_extract(raw, '$.list[*]'),
           lambda e: {_GOOD_HUMIDITY.format(h="json_extract(e, '$.main.humidity')")})) THEN 'bad_humidity'
    END
  FROM s
)
SELECT source_table, doc_id, reason FROM checked WHERE reason IS NOT NULL
"""

STAGE_CURRENT_SQL = f"""
WITH d AS (
  SELECT doc_id, any_value(fetched_at) AS fetched_at,
         CASE WHEN json_valid(any_value(raw_json)) THEN any_value(raw_json) END AS raw
  FROM current_docs GROUP BY doc_id
), bad AS (
  SELECT doc_id FROM ({VALIDATE_DOCUMENTS_SQL}) WHERE source_table = 'current_docs'
)
SELECT doc_id, fetched_at,
  nullif(json_extract_string(raw, '$.name'), '') AS name,
  nullif(json_extract_string(raw, '$.sys.country'), '') AS country,
  {_NUMBER.format(doc="raw", path="$.coord.lat")} AS lat,
  {_NUMBER.format(doc="raw", path="$.coord.lon")} AS lon,
  {_reading_sql("raw", "$")}
FROM d WHERE doc_id NOT IN (SELECT doc_id FROM bad)
"""

STAGE_HISTORY_SQL = f"""
WITH d AS (
  SELECT doc_id, any_value(fetched_at) AS fetched_at,
         CASE WHEN json_valid(any_value(raw_json)) THEN any_value(raw_json) END AS raw
  FROM series_docs WHERE kind = 'init' GROUP BY doc_id
), bad AS (
  SELECT doc_id FROM ({VALIDATE_DOCUMENTS_SQL}) WHERE source_table = 'series_docs'
), e AS (
  SELECT d.doc_id, d.fetched_at, d.raw, CAST(p.i AS INTEGER) AS pos,
         json_extract(d.raw, '$.list[' || p.i || ']') AS el
  FROM d, range(CAST(json_array_length(d.raw, '$.list') AS BIGINT)) p(i)
  WHERE d.doc_id NOT IN (SELECT doc_id FROM bad)
)
SELECT doc_id, pos, fetched_at,
  nullif(json_extract_string(raw, '$.city.name'), '') AS name,
  nullif(json_extract_string(raw, '$.city.country'), '') AS country,
  {_NUMBER.format(doc="raw", path="$.city.coord.lat")} AS lat,
  {_NUMBER.format(doc="raw", path="$.city.coord.lon")} AS lon,
  {_reading_sql("el", "$")}
FROM e
"""

STAGE_FORECASTS_SQL = f"""
WITH d AS (
  SELECT doc_id, any_value(fetched_at) AS fetched_at,
         CASE WHEN json_valid(any_value(raw_json)) THEN any_value(raw_json) END AS raw
  FROM series_docs WHERE kind = 'forecast' GROUP BY doc_id
), bad AS (
  SELECT doc_id FROM ({VALIDATE_DOCUMENTS_SQL}) WHERE source_table = 'series_docs'
), e AS (
  SELECT d.doc_id, d.fetched_at, d.raw, CAST(p.i AS INTEGER) AS pos,
         json_extract(d.raw, '$.list[' || p.i || ']') AS el
  FROM d, range(CAST(json_array_length(d.raw, '$.list') AS BIGINT)) p(i)
  WHERE d.doc_id NOT IN (SELECT doc_id FROM bad)
), r AS (
  SELECT doc_id, pos, fetched_at AS issued_at,
    nullif(json_extract_string(raw, '$.city.name'), '') AS name,
    nullif(json_extract_string(raw, '$.city.country'), '') AS country,
    {_NUMBER.format(doc="raw", path="$.city.coord.lat")} AS lat,
    {_NUMBER.format(doc="raw", path="$.city.coord.lon")} AS lon,
    {_reading_sql("el", "$")},
    {_NUMBER.format(doc="el", path="$.main.temp_min")} AS temp_min,
    {_NUMBER.format(doc="el", path="$.main.temp_max")} AS temp_max,
    CASE WHEN json_type(el, '$.main.pressure') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(el, '$.main.pressure') AS INTEGER) END AS pressure,
    CASE WHEN json_type(el, '$.clouds.all') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(el, '$.clouds.all') AS INTEGER) END AS clouds,
    {_NUMBER.format(doc="el", path="$.pop")} AS pop,
    {_NUMBER.format(doc="el", path='$.rain."3h"')} AS rain_3h
  FROM e
)
SELECT *, CAST(epoch_us(ts) - epoch_us(issued_at) AS DOUBLE) / 3600000000.0 AS lead_hours FROM r
"""
