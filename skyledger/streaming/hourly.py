"""Streaming per-city hourly temperature aggregates with a lateness bound.

A reading counts when it is named, has a time, and was fetched no more than two
hours after its time.  Repeated (name, country, ts) readings count once, the
earliest fetch (then lowest doc_id) winning, so corrections fetched later do not
change an hour.

Each micro-batch adds its counting readings to a table partitioned by day and emits
the hours that closed: those whose end, plus the lateness bound, the newest fetch has
passed.  A document that lands out of order is merged into its hour, which is emitted
again, so the result does not depend on how the stream is cut.  A retried micro-batch
repeats rows that the next read collapses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.flatten import current_readings, parse_current_documents
from skyledger.operators.merge import first_per_key

LATENESS_HOURS = 2
HOUR_KEY = ["name", "country", "window_start"]
READINGS_SCHEMA = (
    "name string, country string, ts timestamp, window_start timestamp, fetched_at timestamp, "
    "doc_id bigint, temp double, day date"
)
HOURS_SCHEMA = (
    "name string, country string, window_start timestamp, n bigint, temp_mean double, "
    "temp_max double, batch_id bigint"
)
PROGRESS_SCHEMA = "batch_id bigint, newest bigint"


def counted_readings(docs: DataFrame) -> DataFrame:
    """Readings that count towards an hour, one per (name, country, ts), with hour and day."""
    r = current_readings(parse_current_documents(docs))
    late_cut = F.col("fetched_at") - F.expr(f"INTERVAL {LATENESS_HOURS} HOURS")
    r = r.where(F.col("name").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") >= late_cut)).select(
        "name", "country", "ts", F.date_trunc("hour", "ts").alias("window_start"), "fetched_at", "doc_id", "temp")
    return _firsts(r).withColumn("day", F.to_date("window_start"))


def _firsts(readings: DataFrame) -> DataFrame:
    return first_per_key(readings, ["name", "country", "ts"], ["fetched_at", "doc_id"])


def _emit(readings: DataFrame, sink: str, batch_id: int) -> None:
    hours = _firsts(readings).groupBy(*HOUR_KEY).agg(
        F.count("*").alias("n"), F.avg("temp").alias("temp_mean"), F.max("temp").alias("temp_max"))
    hours.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{sink}/hours")


def _closed_until(newest_us: int | None) -> Column:
    """Hours that start at or before this time are closed once a document of `newest_us` is in."""
    return F.timestamp_micros(F.lit((newest_us or 0) - (LATENESS_HOURS + 1) * 3_600_000_000))


def merge_batch(docs: DataFrame, batch_id: int, sink: str) -> None:
    """Add one micro-batch and emit the hours that it closes or that it changes after closing."""
    spark = docs.sparkSession
    batch_newest = docs.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    if batch_newest is None:
        return
    counted_readings(docs).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day").write.mode("append").partitionBy(
        "day", "batch_id").parquet(f"{sink}/readings")
    row = spark.createDataFrame([(batch_id, batch_newest)], PROGRESS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{sink}/progress")
    seen = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{sink}/progress").where(F.col("batch_id") <= batch_id)
    before, newest = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("newest"))), F.max("newest")).first()
    closed_before, closed = _closed_until(before), _closed_until(newest)

    readings = spark.read.schema(f"{READINGS_SCHEMA}, batch_id bigint").parquet(f"{sink}/readings")
    start = F.col("window_start")
    closing = readings.where((F.col("day") >= F.to_date(closed_before)) & (start > closed_before) & (start <= closed))
    # Documents out of order reopen hours that closed before; only those days are read again.
    late = readings.where((F.col("batch_id") == batch_id) & (start <= closed_before)).select(
        "day", *[F.col(c).alias(f"late_{c}") for c in HOUR_KEY]).distinct()
    same = (readings["day"] == late["day"]) & (readings["name"] == late["late_name"]) \
        & readings["country"].eqNullSafe(late["late_country"]) & (readings["window_start"] == late["late_window_start"])
    _emit(closing.unionByName(readings.join(late, same, "left_semi")), sink, batch_id)


def close_remaining_hours(spark: SparkSession, sink: str) -> None:
    """Emit the hours still open when the input has ended; later documents may still extend them."""
    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{sink}/progress")
    batch_id, newest = progress.agg(F.max("batch_id"), F.max("newest")).first()
    closed = _closed_until(newest)
    readings = spark.read.schema(READINGS_SCHEMA).parquet(f"{sink}/readings")
    _emit(readings.where((F.col("day") >= F.to_date(closed)) & (F.col("window_start") > closed)), sink, batch_id)


def start_hourly_aggregates(docs_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the aggregation into `sink`; with `available_now` it takes what has landed, then stops."""
    writer = docs_stream.writeStream.foreachBatch(lambda df, batch_id: merge_batch(df, batch_id, sink))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_aggregates(spark: SparkSession, sink: str) -> DataFrame:
    """The emitted hours, each as last emitted."""
    hours = spark.read.schema(HOURS_SCHEMA).parquet(f"{sink}/hours")
    return first_per_key(hours, HOUR_KEY, ["batch_id", "n"], latest=True).select(*HOUR_KEY, "n", "temp_mean", "temp_max")


def _hourly_sql() -> str:
    from skyledger.operators.flatten import STAGE_CURRENT_SQL

    return f"""
WITH staged AS ({STAGE_CURRENT_SQL}), k AS (
  SELECT name, country, ts, arg_min_null(temp, (fetched_at, doc_id)) AS temp
  FROM staged
  WHERE name IS NOT NULL AND ts IS NOT NULL AND ts >= timezone('UTC', fetched_at) - INTERVAL 2 HOUR
  GROUP BY name, country, ts
)
SELECT name, country, date_trunc('hour', ts) AS window_start, count(*) AS n, avg(temp) AS temp_mean,
       max(temp) AS temp_max
FROM k GROUP BY ALL
"""


# Reference SQL (DuckDB dialect) of the final hourly aggregates after the whole
# table has streamed through.
STREAMING_HOURLY_AGGREGATES_SQL = _hourly_sql()
