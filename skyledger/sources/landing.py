"""The landing zone: file discovery, the latest snapshot and the dated archive.

A landed document has the shape (doc_id, file_name, city, kind, fetched_at,
raw_json, http_status), whether it came from a fetch, from a table of landed documents, or
from files on disk (`read_landed_files`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_COLUMNS = ["doc_id", "file_name", "city", "kind", "fetched_at", "raw_json", "http_status"]
ARCHIVE_SCHEMA = (
    "city string, doc_id bigint, path string, fetched_at timestamp, file_name string, "
    "raw_json string, http_status int, ingest_date string, kind string"
)


def _with_status(docs: DataFrame) -> DataFrame:
    """Documents without a status were landed by a fetch that succeeded."""
    return docs if "http_status" in docs.columns else docs.withColumn("http_status", F.lit(200))


def landed_documents(current_docs: DataFrame | None, series_docs: DataFrame | None,
                     current_ok_only: bool = False, series_kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Current and series documents as one landed-document set (union by name)."""
    parts = []
    if current_docs is not None:
        c = current_docs
        if current_ok_only:
            c = c.where(F.col("http_status") == 200)
        parts.append(c.select("doc_id", "file_name", "city", F.lit("current").alias("kind"),
                              "fetched_at", "raw_json", "http_status"))
    if series_docs is not None:
        s = series_docs
        if series_kinds is not None:
            s = s.where(F.col("kind").isin(*series_kinds))
        parts.append(_with_status(s).select(*LANDED_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def in_folder(file_name: Column, folder: str, kind: str) -> Column:
    """`file_name` lies directly in `folder` (not deeper) and ends with `_<kind>.json`."""
    prefix = folder.rstrip("/") + "/"
    rest = F.substring(file_name, len(prefix) + 1, 1 << 30)
    return (
        file_name.startswith(F.lit(prefix))
        & ~rest.contains("/")
        & rest.endswith(F.lit(f"_{kind}.json"))
    )


def scan_landing_folder(current_docs: DataFrame, series_docs: DataFrame, folder: str, kind: str) -> DataFrame:
    """Landed documents of one kind directly inside `folder`; no match gives no rows."""
    if kind == "current":
        docs = current_docs.select("doc_id", "file_name", "city", "fetched_at")
    else:
        docs = series_docs.where(F.col("kind") == kind).select("doc_id", "file_name", "city", "fetched_at")
    return docs.where(in_folder(F.col("file_name"), folder, kind)).dropDuplicates(["doc_id"])


def read_landed_files(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read `<city>_<kind>.json` files directly inside `folder`, one document per file.

    Each file is read whole (pretty-printed JSON spans lines).  The city comes from
    the file name and the fetch time from the file's modification time.  A folder
    without matching files gives an empty result rather than an error.
    """
    df = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*_{kind}.json", recursiveFileLookup=False)
    name = F.col("_metadata.file_name")
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.regexp_extract(name, rf"^(.*)_{kind}\.json$", 1).alias("city"),
        F.lit(kind).alias("kind"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("raw_json"),
        F.lit(200).alias("http_status"),
    )


def latest_snapshot(docs: DataFrame) -> DataFrame:
    """The newest landed document per (city, kind): latest fetched_at, ties to larger doc_id.

    An aggregate (`max_by`), so it is combined map-side before the shuffle.
    """
    agg = docs.groupBy("city", "kind").agg(
        F.max_by(F.struct("doc_id", "fetched_at", "raw_json"), F.struct("fetched_at", "doc_id")).alias("d")
    )
    return agg.select(
        "city",
        "kind",
        F.col("d.doc_id").alias("doc_id"),
        F.col("d.fetched_at").alias("fetched_at"),
        F.concat(F.col("city"), F.lit("_"), F.col("kind"), F.lit(".json")).alias("path"),
        F.col("d.raw_json").alias("raw_json"),
    )


def write_latest_snapshot(snapshot: DataFrame, folder: str) -> None:
    """Write one JSON text file per (kind, city), replacing only those snapshots.

    Dynamic partition overwrite replaces the partitions present in `snapshot` and
    keeps the others, like overwriting `<city>_<kind>.json` in place.
    """
    (
        snapshot.select("kind", "city", "raw_json")
        .repartition("kind", "city")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("kind", "city")
        .text(folder)
    )


def archive_entries(docs: DataFrame) -> DataFrame:
    """Archive rows: every distinct document under its UTC fetch date and kind."""
    d = _with_status(docs).dropDuplicates(["kind", "doc_id"])
    ingest = F.date_format(F.col("fetched_at"), "yyyyMMdd")
    return d.select(
        ingest.alias("ingest_date"),
        "kind",
        "city",
        "doc_id",
        F.concat_ws("/", ingest, F.col("kind"),
                    F.concat(F.col("city"), F.lit("_"), F.col("kind"), F.lit("_"),
                             F.col("doc_id").cast("string"), F.lit(".json"))).alias("path"),
        "fetched_at",
        "file_name",
        "raw_json",
        "http_status",
    )


def append_to_archive(spark: SparkSession, entries: DataFrame, folder: str) -> DataFrame:
    """Append archive entries not yet archived; returns the rows actually added.

    Partitioned by (ingest_date, kind).  Documents already in the archive (same
    kind and doc_id) are skipped, so archiving the same documents twice adds nothing.
    The existing side is restricted to the ingest dates of the new entries.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    new = entries
    if fs.exists(path):
        existing = read_archive(spark, folder).select("ingest_date", "kind", "doc_id")
        dates = entries.select("ingest_date").distinct()
        existing = existing.join(dates, "ingest_date", "left_semi")
        new = entries.join(existing, ["ingest_date", "kind", "doc_id"], "left_anti")
    new = new.checkpoint()
    new.write.mode("append").partitionBy("ingest_date", "kind").parquet(folder)
    return new


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dated archive (partition columns kept as text, e.g. '20260415')."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)


# Reference SQL (DuckDB dialect) for the landing-zone queries.
_SNAPSHOT_DOCS = """
docs AS (
  SELECT doc_id, city, 'current' AS kind, fetched_at, raw_json FROM current_docs WHERE http_status = 200
  UNION ALL
  SELECT doc_id, city, kind, fetched_at, raw_json FROM series_docs WHERE kind = 'forecast'
)"""

LATEST_SNAPSHOT_SQL = f"""
WITH {_SNAPSHOT_DOCS}
SELECT city, kind, arg_max(doc_id, (fetched_at, doc_id)) AS doc_id, max(fetched_at) AS fetched_at,
       city || '_' || kind || '.json' AS path, arg_max(raw_json, (fetched_at, doc_id)) AS raw_json
FROM docs GROUP BY city, kind
"""

DATED_ARCHIVE_SQL = f"""
WITH {_SNAPSHOT_DOCS}, d AS (SELECT DISTINCT doc_id, city, kind, fetched_at FROM docs)
SELECT strftime(timezone('UTC', fetched_at), '%Y%m%d') AS ingest_date, kind, city, doc_id,
       strftime(timezone('UTC', fetched_at), '%Y%m%d') || '/' || kind || '/' || city || '_' || kind || '_'
         || CAST(doc_id AS VARCHAR) || '.json' AS path
FROM d
"""

SCAN_LANDING_FOLDER_SQL = """
SELECT DISTINCT doc_id, file_name, city, fetched_at FROM series_docs
WHERE kind = 'forecast' AND starts_with(file_name, 'archive/20260415/')
  AND NOT contains(substr(file_name, length('archive/20260415/') + 1), '/')
  AND ends_with(file_name, '_forecast.json')
"""
