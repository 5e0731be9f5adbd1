"""A file-based store for the city dimension and the fact table.

Layout under one root folder (any Hadoop file system):

- `cities/v<NNNNNNNNNNNN>/`: dimension snapshots.  A load writes a complete new
  snapshot, checks it and then adds its `_SUCCESS` marker; readers take the newest
  marked folder, so publishing is atomic and an unfinished or refused one is never read.
- `weather_raw/segment=<n>/ts_date=<yyyy-mm-dd>/`: the fact table, partitioned by the
  UTC date of `ts` so that key checks read only the dates a batch touches.  Loads append
  to even segments; a compaction writes the next odd one.
- `compactions/segment=<n>/`: the dates that a finished compaction or correction rewrote.  Its
  segment is read from then on, in place of those dates' earlier segments.  The replaced files
  stay, so running readers keep working; delete them once none needs them.
- `quarantine/`: documents and readings a load refused, with the reason.

A store can also be attached to existing tables (`base_cities`, `base_facts`):
they are read as the first dimension snapshot and the oldest facts, and are
never written, so a deployment starts from its current tables without a copy.

There is no multi-table transaction.  Loads validate first, publish the
dimension, then append facts; ids derive from natural keys, so re-running an
interrupted load completes it without duplicates.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.tables import CITIES_SCHEMA, FACTS_SCHEMA

FACTS_PARTITION = "ts_date"
FACT_COLUMNS = ["id", "city_id", "ts", "source", "kind", "payload"]
CITY_COLUMNS = ["city_id", "name", "country", "lat", "lon"]
# The fetch that a row's values come from.  Rows of loads that don't need it have none.
FETCH = {"fetched_at": "timestamp", "doc_id": "bigint"}
FETCH_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in FETCH.items())
QUARANTINE_SCHEMA = "load string, load_day date, source_table string, doc_id bigint, pos int, reason string"


def _no_fetch() -> dict[str, Column]:
    return {name: F.lit(None).cast(kind) for name, kind in FETCH.items()}


class WeatherStore:
    """The city dimension and fact table of one deployment, rooted at `root`."""

    def __init__(self, spark: SparkSession, root: str, base_cities: str | None = None,
                 base_facts: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_cities = base_cities
        self.base_facts = base_facts
        self.cities_root = f"{self.root}/cities"
        self.facts_path = f"{self.root}/weather_raw"
        self.compactions_root = f"{self.root}/compactions"
        self.quarantine_path = f"{self.root}/quarantine"

    # -- file system helpers (Hadoop API, so HDFS/S3/local all work) ---------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, path

    def _exists(self, p: str) -> bool:
        fs, path = self._path(p)
        return bool(fs.exists(path))

    def names_in(self, folder: str) -> list[str]:
        """Names of the files and folders in `folder`, sorted."""
        fs, path = self._path(folder)
        return sorted(st.getPath().getName() for st in fs.listStatus(path))

    def _mkdirs(self, p: str) -> None:
        fs, path = self._path(p)
        fs.mkdirs(path)

    def _snapshots(self) -> list[tuple[str, bool]]:
        """(name, complete) of every dimension snapshot folder, oldest first."""
        fs, path = self._path(self.cities_root)
        if not fs.exists(path):
            return []
        out = []
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v"):
                done = fs.exists(st.getPath().suffix("/_SUCCESS"))
                out.append((name, bool(done)))
        return sorted(out)

    # -- table existence and creation ----------------------------------------
    def has_cities(self) -> bool:
        if self.base_cities is not None and self._exists(self.base_cities):
            return True
        return any(done for _, done in self._snapshots())

    def has_facts(self) -> bool:
        if self.base_facts is not None and self._exists(self.base_facts):
            return True
        return self._exists(self.facts_path)

    def create_tables(self) -> dict[str, bool]:
        """Create missing tables empty; existing ones are left untouched."""
        created = {"cities": False, "weather_raw": False}
        if not self.has_cities():
            self.publish_cities(self.spark.createDataFrame([], CITIES_SCHEMA))
            created["cities"] = True
        if not self.has_facts():
            self._mkdirs(self.facts_path)
            created["weather_raw"] = True
        elif not self._exists(self.facts_path):
            self._mkdirs(self.facts_path)
        return created

    # -- reads ----------------------------------------------------------------
    def read_cities(self, with_fetch: bool = False) -> DataFrame:
        """The newest dimension snapshot, `with_fetch` also the fetch each city's place comes from."""
        done = [name for name, ok in self._snapshots() if ok]
        if done:
            schema = f"{CITIES_SCHEMA}, {FETCH_SCHEMA}" if with_fetch else CITIES_SCHEMA
            return self.spark.read.schema(schema).parquet(f"{self.cities_root}/{done[-1]}")
        if self.base_cities is not None:
            base = self.spark.read.parquet(self.base_cities).select(*CITY_COLUMNS)
            return base.withColumns(_no_fetch()) if with_fetch else base
        raise FileNotFoundError(f"no cities snapshot under {self.cities_root}")

    def _segments(self, folder: str) -> list[int]:
        """Numbers of the segment folders in `folder`, lowest first."""
        fs, path = self._path(folder)
        names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removeprefix("segment=")) for n in names if n.startswith("segment="))

    def _compactions(self) -> list[int]:
        """Segments of the finished compactions, oldest first."""
        root = self.compactions_root
        return [n for n in self._segments(root) if self._exists(f"{root}/segment={n}/_SUCCESS")]

    def _appended_facts(self) -> DataFrame | None:
        """Live rows of the fact table, chosen by partition: each date from its latest rewriting on."""
        if not self._exists(self.facts_path):
            return None
        facts = self.spark.read.schema(
            f"{FACTS_SCHEMA}, {FETCH_SCHEMA}, segment int, {FACTS_PARTITION} date").parquet(self.facts_path)
        facts = facts.where((F.col("segment") % 2 == 0) | F.col("segment").isin(self._compactions()))
        days_of: dict[int, list[dt.date]] = {}
        for day, last in self._rewritten().items():
            days_of.setdefault(last, []).append(day)
        for last, days in days_of.items():
            replaced = F.col(FACTS_PARTITION).isin(days) & (F.col("segment") < last)
            facts = facts.where(~F.coalesce(replaced, F.lit(False)))
        return facts

    def _rewritten(self) -> dict[dt.date, int]:
        """The segment that last rewrote each date, of those that were rewritten."""
        root, finished = self.compactions_root, self._compactions()
        if not finished:
            return {}
        marks = self.spark.read.schema(f"{FACTS_PARTITION} date, segment int").option("basePath", root).parquet(
            *[f"{root}/segment={n}" for n in finished])
        return dict(map(tuple, marks.groupBy(FACTS_PARTITION).agg(F.max("segment")).collect()))

    def _base_facts(self) -> DataFrame | None:
        if self.base_facts is None:
            return None
        return self.spark.read.parquet(self.base_facts).select(*FACT_COLUMNS)

    def read_facts(self) -> DataFrame:
        """The whole fact table: the attached base facts and every appended fact."""
        parts = [df.select(*FACT_COLUMNS) for df in (self._base_facts(), self._appended_facts()) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], FACTS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_facts_between(self, start_micros: int, end_micros: int, with_fetch: bool = False) -> DataFrame:
        """Facts with ts in [start, end), `with_fetch` also the fetch that each comes from.

        Appended facts are pruned by date partition; the range on `ts` is pushed to
        the Parquet scans, whose row-group statistics skip the rest.
        """
        start = F.timestamp_micros(F.lit(start_micros))
        end = F.timestamp_micros(F.lit(end_micros))
        in_range = (F.col("ts") >= start) & (F.col("ts") < end)
        columns = [*FACT_COLUMNS, *(FETCH if with_fetch else ())]
        parts = []
        base = self._base_facts()
        if base is not None:
            parts.append(base.where(in_range).withColumns(_no_fetch()).select(*columns))
        app = self._appended_facts()
        if app is not None:
            app = app.where(
                (F.col(FACTS_PARTITION) >= F.to_date(start)) & (F.col(FACTS_PARTITION) <= F.to_date(end))
            )
            parts.append(app.where(in_range).select(*columns))
        if not parts:
            return self.spark.createDataFrame([], FACTS_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_quarantine(self) -> DataFrame:
        """What each load refused, once however often the load ran."""
        if not self._exists(self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path).distinct()

    # -- writes ---------------------------------------------------------------
    def write_cities(self, dimension: DataFrame) -> str:
        """Write `dimension` as the next snapshot, not yet published, and return its folder."""
        snaps = self._snapshots()
        n = int(snaps[-1][0][1:]) + 1 if snaps else 1
        target = f"{self.cities_root}/v{n:012d}"
        columns = CITY_COLUMNS + [c for c in FETCH if c in dimension.columns]
        dimension.select(*columns).write.mode("errorifexists").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(target)
        return target

    def publish_snapshot(self, folder: str) -> None:
        """Let readers see a snapshot that `write_cities` wrote."""
        fs, marker = self._path(f"{folder}/_SUCCESS")
        fs.create(marker).close()

    def publish_cities(self, dimension: DataFrame) -> str:
        """Write `dimension` as the next snapshot, publish it and return its folder."""
        target = self.write_cities(dimension)
        self.publish_snapshot(target)
        return target

    def append_facts(self, facts: DataFrame) -> None:
        """Append fact rows (FACTS_SCHEMA columns and, if known, their fetch), partitioned by UTC date of ts.

        Rows without a `source` column are observations of 'openweather'.
        """
        if "source" not in facts.columns:
            facts = facts.withColumn("source", F.lit("openweather"))
        columns = FACT_COLUMNS + [c for c in FETCH if c in facts.columns]
        rows = facts.select(*columns).withColumn(FACTS_PARTITION, F.to_date(F.col("ts")))
        # One task writes one date, or part of a large one, so a load adds few files.
        rows = rows.hint("rebalance", FACTS_PARTITION)
        segment = max(self._compactions(), default=-1) + 1
        rows.write.mode("append").partitionBy(FACTS_PARTITION).parquet(f"{self.facts_path}/segment={segment}")

    def _next_rewriting(self) -> int:
        """The next odd segment, not used by any earlier rewriting, finished or not."""
        segment = max(self._segments(self.facts_path), default=-1) + 1
        return segment + 1 - segment % 2

    def replace_facts(self, facts: DataFrame) -> None:
        """Put `facts` in the place of the appended facts with the same ids.

        Rewrites the dates of these facts, all published at once.  A run that stops before
        that changes nothing and can be repeated.
        """
        rows = facts.select(*FACT_COLUMNS, *FETCH).withColumn(FACTS_PARTITION, F.to_date("ts"))
        days = [r[0] for r in rows.select(FACTS_PARTITION).distinct().collect()]
        if not days:
            return
        others = self._appended_facts().where(F.col(FACTS_PARTITION).isin(days)).drop("segment")
        rows = others.join(rows.select("id"), "id", "left_anti").unionByName(rows)
        segment = self._next_rewriting()
        rows.hint("rebalance", FACTS_PARTITION).write.partitionBy(FACTS_PARTITION).parquet(f"{self.facts_path}/segment={segment}")
        marks = self.spark.createDataFrame([(d,) for d in days], f"{FACTS_PARTITION} date")
        marks.coalesce(1).write.parquet(f"{self.compactions_root}/segment={segment}")

    def compact_facts(self, target_bytes: int = 128 << 20) -> int:
        """Rewrite each date's small appended files into as few as `target_bytes` allows.

        Returns the number of dates rewritten; a second run finds none.  Rows of an interrupted
        run are never read, as its segment is not listed among the finished compactions.
        """
        facts = self._appended_facts()
        if facts is None:
            return 0
        files = facts.select(
            FACTS_PARTITION, "segment", F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size")).distinct()
        needed = F.ceil(F.sum("size") / F.lit(target_bytes)).cast("int")
        # One row per calendar date, so the plan stays small however large the table.
        small = files.groupBy(FACTS_PARTITION).agg(
            needed.alias("needed"), F.count("*").alias("files"), F.max(F.col("segment") % 2 == 0).alias("appended"),
        ).where(F.col("appended") & (F.col("files") > F.col("needed"))).orderBy(FACTS_PARTITION).collect()
        if not small:
            return 0
        slots, total = [], 0
        for row in small:
            slots.append((row[FACTS_PARTITION], total, row["needed"]))
            total += row["needed"]
        plan = self.spark.createDataFrame(slots, f"{FACTS_PARTITION} date, first int, needed int")
        slot = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("needed"))).cast("int")
        segment = self._next_rewriting()
        (
            facts.join(plan, FACTS_PARTITION).repartitionById(total, slot).drop("segment", "first", "needed")
            .write.partitionBy(FACTS_PARTITION).parquet(f"{self.facts_path}/segment={segment}")
        )
        plan.select(FACTS_PARTITION).coalesce(1).write.parquet(f"{self.compactions_root}/segment={segment}")
        return len(small)

    def facts_with_files(self, days: list[dt.date] | None = None) -> DataFrame:
        """Appended facts, of all dates or of `days`, with `data_file`, the file that holds each.

        Files are named relative to the fact table.
        """
        facts = self._appended_facts()
        if days is not None:
            facts = facts.where(F.col(FACTS_PARTITION).isin(days))
        file = F.concat(F.lit("segment="), "segment", F.lit(f"/{FACTS_PARTITION}="), FACTS_PARTITION,
                        F.lit("/"), "_metadata.file_name")
        return facts.select(*FACT_COLUMNS, file.alias("data_file"))

    def all_facts_with_files(self) -> DataFrame:
        """The whole fact table with the `data_file` of each fact; those of the base start with `base/`."""
        if self.base_facts is None:
            return self.facts_with_files()
        file = F.concat(F.lit("base/"), "_metadata.file_name")
        base = self.spark.read.parquet(self.base_facts).select(*FACT_COLUMNS, file.alias("data_file"))
        return base.unionByName(self.facts_with_files())

    def quarantine(self, rows: DataFrame, load: str, load_day: dt.date | Column | None = None) -> None:
        """Record what `load` refused (source_table, doc_id, pos, reason); daily loads name their day."""
        out = rows.select(
            F.lit(load).alias("load"),
            F.lit(load_day).cast("date").alias("load_day"),
            F.col("source_table").cast("string"),
            F.col("doc_id").cast("bigint"),
            F.col("pos").cast("int"),
            F.col("reason").cast("string"),
        )
        out.write.mode("append").parquet(self.quarantine_path)

    def stage(self, rows: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        """Write `rows` once under `_staging/<name>`, by `partition` if given, and return them read back.

        Cuts the lineage of rows computed from the store before the store changes.
        """
        path = f"{self.root}/_staging/{name}"
        if partition is None:
            rows.write.mode("errorifexists").parquet(path)
        else:
            rows.hint("rebalance", partition).write.mode("errorifexists").partitionBy(partition).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def unused_files(self, min_age: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
        """Folders that no reader or later load needs: (path, reason, modified), for you to delete.

        Younger ones than `min_age` are left out, as a running load or reader may still use them.
        The store itself never deletes anything.
        """
        found = []

        def look(folder: str, reason_of: Callable[[str], str | None]) -> None:
            fs, path = self._path(folder)
            for st in fs.listStatus(path) if fs.exists(path) else []:
                modified = dt.datetime.fromtimestamp(st.getModificationTime() / 1000, dt.timezone.utc)
                reason = reason_of(st.getPath().getName())
                if reason and dt.datetime.now(dt.timezone.utc) - modified >= min_age:
                    found.append((st.getPath().toString(), reason, modified))

        snapshots = dict(self._snapshots())
        newest = max((name for name, done in snapshots.items() if done), default="")
        look(self.cities_root, lambda name: None if name == newest or name not in snapshots
             else "superseded snapshot" if snapshots[name] else "stopped load")
        look(f"{self.root}/_staging", lambda name: "staged rows")
        finished, rewritten = self._compactions(), {str(day): last for day, last in self._rewritten().items()}
        for n in self._segments(self.facts_path):
            folder = f"{self.facts_path}/segment={n}"
            if n % 2 and n not in finished:
                look(folder, lambda name: "stopped rewriting")
            else:
                look(folder, lambda name, n=n: "stopped load" if name == "_temporary"
                     else "rewritten date" if rewritten.get(name.removeprefix(f"{FACTS_PARTITION}="), -1) > n else None)
        return self.spark.createDataFrame(found, "path string, reason string, modified timestamp")

    def seed(self, cities: DataFrame, facts: DataFrame) -> "WeatherStore":
        """Initialise the store from existing dimension and fact tables."""
        self.publish_cities(cities)
        self._mkdirs(self.facts_path)
        self.append_facts(facts)
        return self


def load_state_probe(store: WeatherStore) -> dict[str, object]:
    """Whether the first run must backfill: fact table missing or empty.

    `isEmpty()` stops at the first row found, so the probe reads little.
    """
    has_table = store.has_facts()
    has_rows = has_table and not store.read_facts().select("id").isEmpty()
    branch = "skip_init" if has_rows else "prepare_init_files"
    return {"has_table": has_table, "has_rows": has_rows, "branch": branch}


# Reference SQL (DuckDB dialect) for table creation and the load-state probe on
# existing tables.
CREATE_TABLES_SQL = """
SELECT 'cities' AS table_name, count(*) AS row_count, false AS created FROM cities
UNION ALL
SELECT 'weather_raw', count(*), false FROM weather_raw
"""

LOAD_STATE_PROBE_SQL = """
SELECT true AS has_table, count(*) > 0 AS has_rows,
       CASE WHEN count(*) > 0 THEN 'skip_init' ELSE 'prepare_init_files' END AS branch
FROM weather_raw
"""
