"""The scheduled run from request to fact: fetch, land, stage and load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.loads import LoadResult, daily_load
from skyledger.plans.store import WeatherStore
from skyledger.sources import fetch, landing


def fetch_and_load(store: WeatherStore, catalogue: DataFrame, service: Callable[[DataFrame], DataFrame],
                   archive: str, as_of: dt.date, tz: str = "UTC", key_env: str = "WEATHER_API_KEY") -> LoadResult:
    """Fetch the catalogue's weather, land every response in `archive` and load the day's readings.

    `service` answers a request plan with one row per request (columns of `FETCHED_SCHEMA`), for
    example `lambda plan: collect_documents(plan, http_transport(url), raise_on_error=False)`.
    A missing key stops the run before any request.  A request without an answer goes to the
    quarantine and stops no other; forecasts are landed, not loaded.
    """
    fetch.api_key(key_env)
    # Written once: every further action on the answers would send the requests again.
    fetched = service(fetch.request_plan(catalogue)).checkpoint()
    failed = fetched.where(F.col("http_status").isNull())
    store.quarantine(failed.select(
        F.lit("requests").alias("source_table"), F.xxhash64("name", "kind", "query").alias("doc_id"),
        F.lit(None).cast("int").alias("pos"), F.lit("fetch_failed").alias("reason"),
    ), "fetch", as_of)
    landed = fetch.fetched_as_landed(fetched.where(F.col("http_status").isNotNull()))
    landing.append_to_archive(store.spark, landing.archive_entries(landed), archive)
    return daily_load(store, landed.where(F.col("kind") == "current"), as_of, tz)
