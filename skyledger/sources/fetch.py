"""Request planning and fetching of current and forecast documents.

The fetch runs on executors with `mapInPandas`: the request plan is spread over
a chosen number of partitions, which caps how many requests run at once.  The
transport is a plain function `(kind, query) -> (http_status, body)`; the default
one calls an HTTP endpoint whose address and key are configuration, read inside
the executor so the key never appears in a column, a plan or an error message.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, str], tuple[int, str]]

FETCHED_SCHEMA = (
    "name string, lat double, lon double, kind string, query string, "
    "fetched_at timestamp, http_status int, raw_json string, error string"
)


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text (no exponent) that reads back to the same value."""
    dec = x.cast("string").try_cast("decimal(38,30)")
    text = dec.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(trimmed, x.cast("string"))


def request_plan(catalogue: DataFrame, lang: str = "en", units: str = "metric",
                 include_forecast: bool = True) -> DataFrame:
    """One request per distinct catalogue row and kind ('current', plus 'forecast')."""
    kinds = ["current", "forecast"] if include_forecast else ["current"]
    cities = catalogue.select("name", "lat", "lon").distinct()
    query = F.concat(
        F.lit("lat="), F.coalesce(plain_decimal(F.col("lat")), F.lit("")),
        F.lit("&lon="), F.coalesce(plain_decimal(F.col("lon")), F.lit("")),
        F.lit(f"&units={units}&lang={lang}"),
    )
    return cities.select(
        "name", "lat", "lon", F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")
    ).withColumn("query", query)


def api_key(key_env: str = "WEATHER_API_KEY") -> str:
    """The service's key; a run without one fails here, before any request."""
    key = os.environ.get(key_env)
    if not key:
        raise RuntimeError(f"environment variable {key_env} is not set")
    return key


def http_transport(base_url: str, key_env: str = "WEATHER_API_KEY", timeout: float = 30.0) -> Transport:
    """A transport calling `<base_url>/<endpoint>?<query>&appid=<key>`.

    `kind` 'current' maps to endpoint 'weather' and 'forecast' to 'forecast'.  The
    key is read from environment variable `key_env` on the executor.
    """
    def call(kind: str, query: str) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        endpoint = "weather" if kind == "current" else "forecast"
        key = api_key(key_env)
        url = f"{base_url.rstrip('/')}/{endpoint}?{query}&appid={key}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return int(resp.status), resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", "replace")

    return call


def collect_documents(plan: DataFrame, transport: Transport, partitions: int = 8,
                      raise_on_error: bool = True) -> DataFrame:
    """Fetch every planned request and return the documents with fetch time and status.

    A non-200 status raises by default (stopping the run, like a failed request);
    with `raise_on_error=False` it is kept in `http_status`, and a transport
    exception is recorded in `error`, so one bad city does not stop a large
    catalogue.  Persist or land the result before using it twice: every action
    on the returned DataFrame would fetch again.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                status, body, error = None, None, None
                try:
                    status, body = transport(r.kind, r.query)
                except Exception as exc:  # recorded per request
                    if raise_on_error:
                        raise
                    error = type(exc).__name__
                if raise_on_error and status is not None and status != 200:
                    raise RuntimeError(f"fetch failed for {r.name!r} ({r.kind}): HTTP {status}")
                rows.append({
                    "name": r.name, "lat": r.lat, "lon": r.lon, "kind": r.kind, "query": r.query,
                    "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
                    "http_status": status, "raw_json": body, "error": error,
                })
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in FETCHED_SCHEMA.split(", ")])

    spread = plan.repartition(partitions)
    return spread.mapInPandas(fetch, FETCHED_SCHEMA)


def fetched_as_landed(fetched: DataFrame) -> DataFrame:
    """Fetched documents in the landed-document shape, with a stable doc_id.

    A service that names its documents gives `doc_id` itself.
    """
    doc_id = F.xxhash64(F.col("name"), F.col("kind"), F.col("query"), F.col("fetched_at"))
    if "doc_id" in fetched.columns:
        doc_id = F.coalesce(F.col("doc_id"), doc_id)
    return fetched.select(
        doc_id.alias("doc_id"),
        F.concat(F.col("name"), F.lit("_"), F.col("kind"), F.lit(".json")).alias("file_name"),
        F.col("name").alias("city"),
        "kind",
        "fetched_at",
        "http_status",
        "raw_json",
    )


# Reference SQL (DuckDB dialect) for request_plan with its default parameters.
_PLAIN = ("regexp_replace(regexp_replace(CAST(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) AS VARCHAR), "
          "'(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')")
REQUEST_PLAN_SQL = f"""
SELECT c.name, c.lat, c.lon, k.kind,
  'lat=' || coalesce({_PLAIN.format(x="c.lat")}, '') || '&lon=' || coalesce({_PLAIN.format(x="c.lon")}, '')
    || '&units=metric&lang=en' AS query
FROM (SELECT DISTINCT name, lat, lon FROM city_catalogue) c, (VALUES ('current'), ('forecast')) k(kind)
"""
