"""Table names, declared schemas and readers for the weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYLOAD_TYPE = (
    "struct<dt:bigint,main:struct<temp:double,feels_like:double,humidity:int>,"
    "wind:struct<speed:double>,weather:array<struct<description:string>>>"
)

CITIES_SCHEMA = "city_id bigint, name string, country string, lat double, lon double"
FACTS_SCHEMA = (
    f"id bigint, city_id bigint, ts timestamp, source string, kind string, payload {PAYLOAD_TYPE}"
)
CURRENT_DOCS_SCHEMA = (
    "doc_id bigint, file_name string, city string, fetched_at timestamp, "
    "http_status int, raw_json string"
)
SERIES_DOCS_SCHEMA = (
    "doc_id bigint, file_name string, city string, kind string, fetched_at timestamp, "
    "raw_json string"
)

READING_COLUMNS = [
    "name", "country", "lat", "lon", "ts",
    "temp", "feels_like", "humidity", "wind_speed", "description",
]

APPENDED_FACT_COLUMNS = ["name", "country", "ts", "source", "kind", "id", "payload"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
