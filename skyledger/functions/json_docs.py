"""Parsing and validation expressions for landed weather API documents.

Documents are parsed with `from_json` against narrow declared schemas, so only
the fields a load reads are materialised.  Numeric fields are declared DOUBLE:
a JSON number is taken by value and a JSON string, boolean or object gives NULL.
Humidity is declared STRING so its literal JSON text can be checked: Spark
returns the text of a number token, or the content of a string token.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Fields of a current-weather response that the loads read.
CURRENT_BODY_SCHEMA = (
    "name string, sys struct<country:string>, coord struct<lat:double,lon:double>, "
    "main struct<temp:double,feels_like:double,humidity:string>, "
    "wind struct<speed:double>, weather array<struct<description:string>>, dt double"
)

# One element of a series document's `list` (backfill and forecast share it).
SERIES_ELEMENT_TYPE = (
    "struct<dt:double,"
    "main:struct<temp:double,feels_like:double,humidity:string,temp_min:double,"
    "temp_max:double,pressure:double>,"
    "wind:struct<speed:double>,weather:array<struct<description:string>>,"
    "clouds:struct<all:double>,pop:double,rain:struct<`3h`:double>>"
)

# `city` is kept as JSON text so that an empty object `{}` can be told apart, and so are
# the elements, each parsed on its own, so that one that is no object leaves the others whole.
SERIES_BODY_SCHEMA = "city string, list array<string>"
CITY_HEADER_SCHEMA = "name string, country string, coord struct<lat:double,lon:double>"

INTEGER_TEXT = r"^[+-]?[0-9]+$"
JSON_WS_THEN_OBJECT = r"^[ \t\r\n]*[{]"


def is_single_json_value(raw: Column) -> Column:
    """True when `raw` is exactly one complete, strictly valid JSON value.

    Wrapping the text in brackets makes trailing text or a second value a syntax
    error (or a second array element), and the strict length parser rejects
    truncated bodies and non-standard tokens such as NaN.  Neither sees a body that
    closes the brackets itself, nor quotes and line breaks that JSON forbids, so the
    text must also parse as the first of two fields with the second still in its place.
    Objects may repeat a key.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    n = F.json_array_length(F.concat(F.lit("["), raw, F.lit("]")))
    fields = F.try_parse_json(F.concat(F.lit('{"v":'), raw, F.lit(',"end":1}')))
    return F.coalesce((n == 1) & (F.try_variant_get(fields, "$.end", "int") == 1), F.lit(False))


def is_json_object_text(raw: Column) -> Column:
    """For a valid JSON text: whether its value is an object."""
    return F.regexp_like(raw, F.lit(JSON_WS_THEN_OBJECT))


def bad_integer_text(text: Column) -> Column:
    """A present, non-null value that is not an integer literal or integer text."""
    return text.isNotNull() & ~F.regexp_like(text, F.lit(INTEGER_TEXT))


def epoch_seconds_to_ts(dt: Column) -> Column:
    """UTC epoch seconds (DOUBLE) to a timestamp, exact to the microsecond."""
    micros = F.round(dt * F.lit(1_000_000.0)).try_cast("bigint")
    return F.timestamp_micros(micros)


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def first_description(weather: Column) -> Column:
    """Description of the first `weather` element; NULL if missing, empty or [null]."""
    return empty_to_null(F.get(weather, 0).getField("description"))


def integer_from_text(text: Column) -> Column:
    return text.try_cast("int")
