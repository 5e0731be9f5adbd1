"""Training inputs, dataset splits and (input, reference report) pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import collapse_ws, nfc, one_decimal, strip_to_null
from skyledger.operators.merge import first_per_key, payload_of

SPLITS = (("train", 0.8), ("validation", 0.1), ("test", 0.1))


def _label(label: str, value: Column, suffix: str = "") -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(label), value, F.lit(suffix)))


def input_text(name: Column, country: Column, ts: Column, payload: Column) -> Column:
    """One-line training input: labelled fields in a fixed order, NULL fields left out."""
    main = payload.getField("main")
    fields = [
        _label("city: ", strip_to_null(name)),
        _label("country: ", strip_to_null(country)),
        _label("time: ", F.date_format(ts, "yyyy-MM-dd HH:mm"), " UTC"),
        _label("temp: ", one_decimal(main.getField("temp")), " C"),
        _label("feels like: ", one_decimal(main.getField("feels_like")), " C"),
        _label("humidity: ", main.getField("humidity").cast("string"), "%"),
        _label("wind: ", one_decimal(payload.getField("wind").getField("speed")), " m/s"),
        _label("sky: ", strip_to_null(F.get(payload.getField("weather"), 0).getField("description"))),
    ]
    return F.concat_ws("; ", *fields)


def training_text(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """One training input per fact whose city is in the dimension."""
    j = facts.select("id", "city_id", "ts", "payload").join(
        cities.select("city_id", "name", "country"), "city_id"
    )
    return j.select("id", "city_id", "ts", input_text(F.col("name"), F.col("country"), F.col("ts"), F.col("payload")).alias("input_text"))


def split_of(city_id: Column, day: Column, seed: int = 42, splits=SPLITS) -> Column:
    """Deterministic split of a (city_id, day) group from a seeded hash.

    The hash depends only on city_id, day and seed, so the split is the same
    across runs, partitionings and row orders, and one day never straddles splits.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), city_id.cast("bigint"), F.unix_date(day).cast("bigint"))
    u = F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)
    total = sum(w for _, w in splits)
    expr, acc = None, 0.0
    for name, w in splits[:-1]:
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    return expr.otherwise(F.lit(splits[-1][0]))


def dataset_split(texts: DataFrame, seed: int = 42, splits=SPLITS) -> DataFrame:
    """Assign every training row the split of its (city_id, UTC day) group."""
    day = F.to_date("ts")
    return texts.select("id", "city_id", day.alias("day")).withColumn(
        "split", split_of(F.col("city_id"), F.col("day"), seed, splits)
    )


def duplicate_training_texts(texts: DataFrame) -> DataFrame:
    """Inputs occurring in two or more (city_id, day) groups, which could leak across splits."""
    agg = texts.groupBy("input_text").agg(
        F.count_distinct(F.struct("city_id", F.to_date("ts"))).alias("n_groups"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return agg.where(F.col("n_groups") >= 2)


def daily_inputs(texts: DataFrame) -> DataFrame:
    """Per (city_id, UTC day): the day's inputs joined by line feeds in (ts, id) order.

    One group holds one city's readings of one day, a size bounded by the fetch
    schedule rather than by the table.
    """
    g = texts.groupBy("city_id", F.to_date("ts").alias("day")).agg(
        F.array_sort(F.collect_list(F.struct("ts", "id", "input_text"))).alias("rows")
    )
    return g.select("city_id", "day", F.concat_ws("\n", F.col("rows.input_text")).alias("input"))


def clean_reference_reports(refs: DataFrame) -> DataFrame:
    """Reference reports in NFC with collapsed white space, one per city, day and language."""
    text = collapse_ws(nfc(F.col("report")))
    cleaned = refs.where(F.col("report").isNotNull()).select(
        "ref_id", "city", "country", "day", "lang", text.alias("text")
    ).where(F.col("text") != "")
    return first_per_key(cleaned, ["city", "country", "day", "lang"], ["ref_id"]).select(
        "ref_id", "city", "country", "day", "lang", "text"
    )


def training_pairs(texts: DataFrame, cities: DataFrame, cleaned_refs: DataFrame) -> DataFrame:
    """(input, target) pairs: a city-day's inputs with that day's reference reports."""
    inputs = daily_inputs(texts)
    c = cities.select("city_id", F.col("name"), F.col("country"))
    r = cleaned_refs.select("ref_id", "city", F.col("country").alias("r_country"), "day", "lang", "text")
    cond = (F.regexp_replace(r["city"], r"(?U)^\s+|\s+$", "") == F.regexp_replace(c["name"], r"(?U)^\s+|\s+$", "")) \
        & r["r_country"].eqNullSafe(c["country"])
    ref_city = r.join(c, cond).select("ref_id", "city_id", "day", "lang", "text")
    pairs = ref_city.join(inputs, ["city_id", "day"])
    return pairs.select("ref_id", "city_id", "day", "lang", "input", F.col("text").alias("target"))


def report_dataset(readings: DataFrame, cleaned_refs: DataFrame, seed: int = 42) -> DataFrame:
    """The report model's data set: each reference report with its city-day's readings and split.

    A city is its name without surrounding white space, and its country.  Of repeated
    readings of a city and time the earliest fetch stays.  Only city-days that have a
    report are worded.  The split depends on city, day and seed alone.
    """
    def stripped(name: Column) -> Column:
        return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")

    refs = cleaned_refs.select(
        "ref_id", stripped(F.col("city")).alias("city"), "country", "day", "lang", F.col("text").alias("target"))
    r = readings.where(F.col("name").isNotNull() & F.col("ts").isNotNull()).select(
        stripped(F.col("name")).alias("city"), "country", "ts", F.to_date("ts").alias("day"),
        "fetched_at", "doc_id", payload_of().alias("payload"))

    def same_day(left: DataFrame, right: DataFrame) -> Column:
        return (left["city"] == right["city"]) & left["country"].eqNullSafe(right["country"]) & (left["day"] == right["day"])

    wanted = r.join(refs, same_day(r, refs), "left_semi")
    firsts = first_per_key(wanted, ["city", "country", "ts"], ["fetched_at", "doc_id"])
    line = input_text(F.col("city"), F.col("country"), F.col("ts"), F.col("payload"))
    inputs = firsts.groupBy("city", "country", "day").agg(
        F.array_sort(F.collect_list(F.struct("ts", line.alias("line")))).alias("rows")
    ).withColumn("input", F.concat_ws("\n", F.col("rows.line")))
    split = split_of(F.xxhash64(refs["city"], F.coalesce(refs["country"], F.lit(""))), refs["day"], seed)
    return refs.join(inputs, same_day(refs, inputs)).select(
        "ref_id", refs["city"], refs["country"], refs["day"], "lang", "input", "target", split.alias("split"))


# Reference SQL (DuckDB dialect) for the training-data queries.  `_ONE_DECIMAL`
# formats a double from its shortest decimal text, rounding halves away from zero.
_ONE_DECIMAL = "CAST(CAST(round(TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 1) AS DECIMAL(38,1)) AS VARCHAR)"
_STRIP = "nullif(regexp_replace({x}, '^[\\t\\n\\v\\f\\r\\p{{Z}}\\x{{85}}]+|[\\t\\n\\v\\f\\r\\p{{Z}}\\x{{85}}]+$', '', 'g'), '')"


def _label_sql(label: str, value: str, suffix: str = "") -> str:
    return f"CASE WHEN ({value}) IS NOT NULL THEN '{label}' || ({value}) || '{suffix}' END"


TRAINING_TEXT_SQL = f"""
SELECT w.id, w.city_id, w.ts, concat_ws('; ',
  {_label_sql("city: ", _STRIP.format(x="c.name"))},
  {_label_sql("country: ", _STRIP.format(x="c.country"))},
  {_label_sql("time: ", "strftime(timezone('UTC', w.ts), '%Y-%m-%d %H:%M')", " UTC")},
  {_label_sql("temp: ", _ONE_DECIMAL.format(x="w.payload.main.temp"), " C")},
  {_label_sql("feels like: ", _ONE_DECIMAL.format(x="w.payload.main.feels_like"), " C")},
  {_label_sql("humidity: ", "CAST(w.payload.main.humidity AS VARCHAR)", "%")},
  {_label_sql("wind: ", _ONE_DECIMAL.format(x="w.payload.wind.speed"), " m/s")},
  {_label_sql("sky: ", _STRIP.format(x="w.payload.weather[1].description"))}
) AS input_text
FROM weather_raw w JOIN cities c USING (city_id)
"""

DUPLICATE_TRAINING_TEXTS_SQL = f"""
SELECT input_text, count(DISTINCT (city_id, CAST(timezone('UTC', ts) AS DATE))) AS n_groups, count(*) AS n_rows
FROM ({TRAINING_TEXT_SQL}) GROUP BY input_text
HAVING count(DISTINCT (city_id, CAST(timezone('UTC', ts) AS DATE))) >= 2
"""

_WS = "[\\t\\n\\v\\f\\r\\p{Z}\\x{85}]"

CLEAN_REFERENCE_REPORTS_SQL = f"""
WITH c AS (
  SELECT ref_id, city, country, day, lang,
         regexp_replace(regexp_replace(nfc_normalize(report), '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g') AS text
  FROM report_refs WHERE report IS NOT NULL
)
SELECT ref_id, city, country, day, lang, text FROM (
  SELECT *, row_number() OVER (PARTITION BY city, country, day, lang ORDER BY ref_id) AS r FROM c WHERE text <> ''
) WHERE r = 1
"""

TRAINING_PAIRS_SQL = f"""
WITH t AS ({TRAINING_TEXT_SQL}), inputs AS (
  SELECT city_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         string_agg(input_text, chr(10) ORDER BY ts, id) AS input
  FROM t GROUP BY 1, 2
), refs AS ({CLEAN_REFERENCE_REPORTS_SQL}), rc AS (
  SELECT r.ref_id, c.city_id, r.day, r.lang, r.text
  FROM refs r JOIN cities c
    ON regexp_replace(r.city, '^{_WS}+|{_WS}+$', '', 'g') = regexp_replace(c.name, '^{_WS}+|{_WS}+$', '', 'g')
   AND r.country IS NOT DISTINCT FROM c.country
)
SELECT rc.ref_id, rc.city_id, rc.day, rc.lang, i.input, rc.text AS target
FROM rc JOIN inputs i ON rc.city_id = i.city_id AND rc.day = i.day
"""
