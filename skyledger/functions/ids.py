"""Deterministic 64-bit surrogate ids from natural keys.

Each key field is encoded as `N` when NULL, else `V<length>:<text>`, and the
fields are joined after a domain tag.  The length prefix makes the encoding
injective, so ('ab', 'c') and ('a', 'bc') or ('a', NULL) and (NULL, 'a') never
share an encoding.  The id is the first 16 hex digits of the MD5 of that text,
read as a signed 64-bit integer, so it depends only on the key's values: the
same across runs, input orders and partitionings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_field(c: Column) -> Column:
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def ts_text(ts: Column) -> Column:
    """A time-zone independent text for a timestamp: its epoch microseconds."""
    return F.unix_micros(ts).cast("string")


def key_id(tag: str, *fields: Column) -> Column:
    """64-bit id of a natural key; `tag` separates id domains (cities, facts)."""
    enc = F.concat_ws("|", F.lit(tag), *[encode_field(f) for f in fields])
    return F.conv(F.substring(F.md5(enc), 1, 16), 16, -10).cast("bigint")


def city_id(name: Column, country: Column) -> Column:
    return key_id("city", name, country)


def fact_id(name: Column, country: Column, ts: Column, source: Column, kind: Column) -> Column:
    return key_id("fact", name, country, ts_text(ts), source, kind)


def key_id_sql(tag: str, *fields: str) -> str:
    """The same id written as DuckDB SQL over field expressions (for reference SQL)."""
    enc = " || '|' || ".join(
        [f"'{tag}'"] + [f"(CASE WHEN {f} IS NULL THEN 'N' ELSE 'V' || length({f}) || ':' || {f} END)" for f in fields]
    )
    u = f"CAST('0x' || substr(md5({enc}), 1, 16) AS UBIGINT)"
    return (f"CAST(CAST({u} AS HUGEINT) - CASE WHEN {u} >= 9223372036854775808 "
            f"THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT)")
