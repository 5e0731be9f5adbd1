"""The staging CSV: a header line and one line per reading, readable back typed.

Dialect: comma separated, UTF-8, NULL written as an empty unquoted field, a
field holding a comma, quote, CR, LF or surrounding white space quoted with
quotes doubled, and times in ISO-8601 with offset `+00:00` and a fraction only
when it is non-zero.  Loading back declares the schema and fails on any value
that does not convert.

A staging file is one CSV file or a folder of part files, whose lines follow each
other in the order of the part names.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STAGING_COLUMNS = [
    "doc_id", "name", "country", "lat", "lon", "ts",
    "temp", "feels_like", "humidity", "wind_speed", "description",
]
STAGING_SCHEMA = (
    "doc_id bigint, name string, country string, lat double, lon double, ts timestamp, "
    "temp double, feels_like double, humidity int, wind_speed double, description string"
)
READING_LINE_SCHEMA = STAGING_SCHEMA.removeprefix("doc_id bigint, ")
READ_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8",
}
TS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text in UTC with offset +00:00; microseconds only when non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0,
        F.concat(F.lit("."), F.date_format(ts, "SSSSSS")),
    ).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def staging_folder(root: str, run: str = "daily", now: dt.datetime | None = None) -> str:
    """Folder name for one staging CSV: fixed for the backfill, UTC-stamped for daily runs.

    The backfill always writes `<root>/init`; a daily run writes
    `<root>/today_<yyyyMMdd_HHmmss>` (UTC), so reruns never overwrite each other.
    """
    if run == "backfill":
        return f"{root.rstrip('/')}/init"
    now = now or dt.datetime.now(dt.timezone.utc)
    return f"{root.rstrip('/')}/today_{now.astimezone(dt.timezone.utc):%Y%m%d_%H%M%S}"


def _csv_field(value: Column, is_text: bool) -> Column:
    """One field: NULL is empty; text that plain CSV would change is quoted, quotes doubled."""
    text = value.cast("string")
    if is_text:
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when((text == "") | text.rlike(r'(?U)[,"\r\n]|^\s|\s$'), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def write_staging_csv(readings: DataFrame, folder: str, columns: Sequence[str] = STAGING_COLUMNS,
                      order: Sequence[str] = ()) -> None:
    """Write readings as staging CSV files (each with the header line), sorted by `order` if given."""
    if order:
        readings = readings.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = readings.select(*[iso_utc(F.col(c)).alias(c) if c == "ts" else F.col(c) for c in columns])
    text_columns = {"name", "country", "description"}
    line = F.concat_ws(",", *[_csv_field(F.col(c), c in text_columns) for c in columns])
    # The low 33 bits of the id count a partition's rows, and a partition becomes one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(first, F.lit(",".join(columns) + "\n")).otherwise(F.lit(""))
    rows.select(F.concat(header, line).alias("value")).write.mode("errorifexists").text(folder)


def read_staging_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging CSV back with the declared schema; a bad value in any column fails here.

    Reads the files once to check them, as later queries convert only the columns they use.
    """
    rows = spark.read.schema(STAGING_SCHEMA).options(**READ_OPTIONS, timestampFormat=TS_PATTERN, mode="FAILFAST").csv(folder)
    rows.write.format("noop").mode("overwrite").save()
    return rows


def read_staging_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Lines of several staging files with their place: `file`, `part` and, rising within a part, `line`.

    `bad_line` holds the text of a line with a value that does not convert, else NULL.  Places hold
    only until the rows are moved, so write the result before anything else.
    """
    rows = spark.read.schema(f"{READING_LINE_SCHEMA}, bad_line string").options(
        **READ_OPTIONS, timestampFormat=TS_PATTERN, mode="PERMISSIVE", columnNameOfCorruptRecord="bad_line").csv(list(files))
    path = F.col("_metadata.file_path")
    names = "|".join(re.escape(f.rstrip("/").rsplit("/", 1)[-1]) for f in files)
    return rows.select(
        F.regexp_extract(path, f"/({names})(/[^/]*)?$", 1).alias("file"), F.col("_metadata.file_name").alias("part"),
        F.monotonically_increasing_id().alias("line"), *rows.columns)
