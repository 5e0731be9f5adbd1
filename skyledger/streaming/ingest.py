"""Incremental ingest: stream newly landed current documents into the store.

Each micro-batch runs as one load (`foreachBatch`): its documents update the
city dimension (latest fetch wins) and each reading becomes a fact only when its
time falls on its own processing day, the date of its fetch.  Keys already
stored add nothing, so re-delivered documents and replays are ignored.  A fact
key can only arrive on the day its time falls on, so processing documents in
fetch order gives the same tables however the stream is cut into micro-batches,
and the same as running the daily load day by day.  Progress lives in the
query's checkpoint, so a stopped ingest resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.checks import day_bounds_micros
from skyledger.operators.flatten import current_readings, parse_current_documents
from skyledger.plans.loads import load_readings
from skyledger.plans.store import WeatherStore
from skyledger.tables import CURRENT_DOCS_SCHEMA


def local_date(ts: F.Column, tz: str) -> F.Column:
    return F.to_date(F.from_utc_timestamp(ts, tz))


def on_fetch_day(tz: str = "UTC") -> F.Column:
    """The reading's time falls on the day it was fetched, so it may become a fact."""
    return local_date(F.col("ts"), tz) == local_date(F.col("fetched_at"), tz)


def quarantine_failing(store: WeatherStore, parsed: DataFrame, load: str) -> None:
    """Record the parsed current documents that cannot be loaded."""
    bad = parsed.where(F.col("reason").isNotNull()).select(
        F.lit("current_docs").alias("source_table"), "doc_id", F.lit(None).cast("int").alias("pos"), "reason"
    ).dropDuplicates(["doc_id"])
    store.quarantine(bad, load)


def ingest_batch(store: WeatherStore, docs: DataFrame, tz: str = "UTC") -> None:
    """Load one micro-batch of current documents, judging each against its fetch day."""
    span = docs.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if span is None or span["lo"] is None:
        return
    parsed = parse_current_documents(docs).drop("raw_json").persist()
    quarantine_failing(store, parsed, "incremental_ingest")
    readings = current_readings(parsed).dropDuplicates(["doc_id"])
    zone_lo = span["lo"].date() - dt.timedelta(days=1)
    zone_hi = span["hi"].date() + dt.timedelta(days=1)
    window = (day_bounds_micros(zone_lo, tz)[0], day_bounds_micros(zone_hi, tz)[1])
    try:
        load_readings(
            store, readings, source="openweather", kind="current", order=["fetched_at", "doc_id"],
            fact_filter=on_fetch_day(tz), stored_window=window,
        )
    finally:
        parsed.unpersist()


def landed_current_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Current documents arriving as Parquet files in `landing`, oldest file first."""
    return (
        spark.readStream.schema(CURRENT_DOCS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def start_incremental_ingest(store: WeatherStore, docs_stream: DataFrame, checkpoint: str, tz: str = "UTC",
                             available_now: bool = True, load_batch: Callable = ingest_batch) -> StreamingQuery:
    """Start the ingest; with `available_now` it processes what has landed, then stops.

    Documents must arrive in fetch order, or else take `late.ingest_any_order` as `load_batch`.
    """
    writer = docs_stream.writeStream.foreachBatch(
        lambda df, batch_id: load_batch(store, df, tz)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def appended_since(store: WeatherStore, before: DataFrame) -> DataFrame:
    """Facts in the store that are not in `before` (by id), with their city name and country."""
    f = store.read_facts().join(before.select("id"), "id", "left_anti")
    c = store.read_cities().select("city_id", "name", "country")
    return f.join(c, "city_id").select("name", "country", "ts", "source", "kind", "id", "payload")
