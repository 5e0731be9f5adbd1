"""Exact nearest neighbours for points of a few dimensions.

Cuts through the densest places deal the points into leaves of about equal size.  A query is compared
with the leaf it lies in first, then with those leaves only that may hold something nearer, so it meets
its neighbourhood, however large or clustered the tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

FOUND = "query long, group string, at array<double>, apart long, id long, distance double"
EARTH_RADIUS_KM = 6371.0088
LEAF = 500  # points of a leaf, about
SAMPLE = 100_000  # points that the cuts are fitted on, at most; every point is searched
TOGETHER = 20_000  # queries that are compared with a leaf at once, about


class Leaves:
    """Boxes of about equally many points; node n is cut in two, which are nodes 2n and 2n + 1."""

    def __init__(self, at: np.ndarray, count: int):
        self.depth = max(0, math.ceil(math.log2(max(1, min(count / LEAF, len(at) / 8)))))
        self.axis, self.cut = np.zeros(1 << self.depth, np.int64), np.zeros(1 << self.depth)
        parts = {1: at}
        for node in range(1, 1 << self.depth):
            own = parts.pop(node)
            if len(own):
                self.axis[node] = np.ptp(own, axis=0).argmax()
                self.cut[node] = np.median(own[:, self.axis[node]])
            above = own[:, self.axis[node]] >= self.cut[node]
            parts[2 * node], parts[2 * node + 1] = own[~above], own[above]

    def around(self, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of `at` and a leaf that comes within its `reach`; with 0, the leaf it lies in."""
        row, node = np.arange(len(at)), np.ones(len(at), np.int64)
        for _ in range(self.depth):
            above = at[row, self.axis[node]] - self.cut[node]
            low, high = above < reach[row], above >= -reach[row]
            row, node = np.concatenate([row[low], row[high]]), np.concatenate([2 * node[low], 2 * node[high] + 1])
        return row, node


def _fitted(points: DataFrame, dims: int) -> dict[str, Leaves]:
    """Leaves for each group of points."""
    counts = {r["group"]: r["count"] for r in points.groupBy("group").count().collect()}
    share = SAMPLE / max(1, sum(counts.values()))
    sample = points.select("group", "at") if share >= 1 else points.select("group", "at").sample(share, seed=1)
    found: dict[str, list] = {group: [] for group in counts}
    for r in sample.collect():
        found[r["group"]].append(r["at"])
    return {group: Leaves(np.array(at, float).reshape(-1, dims), counts[group]) for group, at in found.items()}


def _compared(queries: pa.Table, points: pa.Table, dims: int) -> pa.Table:
    """Each query with the nearest point of one leaf; one with a `reach` only if the point lies within it."""
    points = points.sort_by("id")
    spots = lambda table: np.array(table.column("at").combine_chunks().flatten(), float).reshape(-1, dims)
    at, there, ids = spots(queries), spots(points), points.column("id").to_numpy()
    own, other, reach = queries.column("apart").to_numpy(), points.column("apart").to_numpy(), queries.column("reach").to_numpy()
    best, distance = np.zeros(len(at), np.int64), np.full(len(at), np.inf)
    step = 1_000_000 // max(1, len(ids)) + 1
    for i in range(0, len(at) if len(ids) else 0, step):
        part = slice(i, i + step)
        apart = np.zeros((len(at[part]), len(ids)))
        for d in range(dims):
            apart += np.square(at[part, d, None] - there[:, d])
        apart = np.sqrt(apart, out=apart)
        apart[own[part, None] == other] = np.inf
        # Differences in the last digits are noise of the arithmetic and decide nothing.
        first = (apart <= apart.min(axis=1, keepdims=True) + 1e-12).argmax(axis=1)
        best[part], distance[part] = ids[first], apart[np.arange(len(first)), first]
    near = np.isfinite(distance)
    kept = near & (distance <= reach) | (reach == 0)
    found = queries.select(["query", "group", "at", "apart"])
    return found.append_column("id", pa.array(best, mask=~near)).append_column("distance", pa.array(distance, mask=~near)).filter(pa.array(kept))


def nearest(queries: DataFrame, points: DataFrame, key: Sequence[str], dims: int, same: Sequence[str] = (),
            apart: str | None = None) -> DataFrame:
    """The nearest point of each query: its `key` columns, `id` and `distance`.

    Both tables have `at`, an array of `dims` coordinates without NULLs; points have `id`, and of equally
    near ones the lowest wins.  `same` names columns of the key in which query and point must agree, with
    few different values; `apart` a column of both in which they must differ.  Queries without any such
    point give no row.
    """
    spark = queries.sparkSession
    group = F.to_json(F.struct(*same)) if same else F.lit("")
    other = F.xxhash64(F.to_json(F.struct(apart))) if apart else None
    points = points.na.drop(subset=list(same)) if same else points
    points = points.select(group.alias("group"), "at", (other if apart else F.lit(0).cast("long")).alias("apart"), "id")
    # Of points at one place only the lowest id can win, or the lowest one from elsewhere.
    points = points.groupBy("group", "at", "apart").agg(F.min("id").alias("id"))
    ranked = F.row_number().over(Window.partitionBy("group", "at").orderBy("id"))
    points = staged(spark, points.withColumn("place", ranked).where("place <= 2").select("group", "at", "apart", "id"), "points")
    queries = queries.na.drop(subset=list(same)) if same else queries
    queries = staged(spark, queries.select(
        *key, F.monotonically_increasing_id().alias("query"), group.alias("group"), "at",
        (other if apart else F.lit(1).cast("long")).alias("apart")), "queries")
    leaves = _fitted(points, dims)

    def leaves_around(groups: pd.Series, at: pd.Series, reach: pd.Series) -> pd.Series:
        found: list = [[]] * len(at)
        for name, rows in groups.groupby(groups.to_numpy()).indices.items():
            if name in leaves:
                row, leaf = leaves[name].around(np.stack(at.to_numpy()[rows]), reach.to_numpy()[rows])
                order = np.argsort(row, kind="stable")
                for i, own in zip(rows, np.split(leaf[order], np.searchsorted(row[order], np.arange(1, len(rows))))):
                    found[i] = own
        return pd.Series(found, dtype=object)

    near = F.pandas_udf(leaves_around, "array<long>")
    zero = F.lit(0.0)
    dealt = points.withColumn("leaf", near("group", "at", zero)[0])
    salts = queries.count() // (TOGETHER * sum(1 << x.depth for x in leaves.values()) or 1) + 1
    dealt = dealt.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).groupBy("group", "leaf", "salt")

    def search(asked: DataFrame) -> DataFrame:
        asked = asked.select("query", "group", "at", "apart", "reach", F.explode("leaves").alias("leaf"), F.pmod(F.xxhash64("query"), F.lit(salts)).cast("int").alias("salt"))
        return asked.groupBy("group", "leaf", "salt").cogroup(dealt).applyInArrow(lambda q, p: _compared(q, p, dims), FOUND)

    first = staged(spark, search(queries.withColumn("reach", zero).withColumn("leaves", near("group", "at", "reach"))), "nearest")
    reach = F.coalesce(F.col("distance") * (1 + 1e-9) + 2e-12, F.lit(math.inf))
    again = first.withColumn("reach", reach).withColumn("leaves", F.array_except(near("group", "at", "reach"), near("group", "at", zero)))
    best = first.unionByName(search(again)).where("id IS NOT NULL").groupBy("query").agg(
        F.min(F.struct(F.round("distance", 12).alias("about"), "id", "distance")).alias("near"))
    return queries.join(best, "query").select(*key, "near.id", "near.distance")


def on_sphere(lat: Column, lon: Column) -> Column:
    """A place as a point on the unit sphere, where neither the poles nor the date line are special."""
    lat, lon = F.radians(lat), F.radians(lon)
    return F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))


def is_place(lat: Column, lon: Column) -> Column:
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def match_cities_by_place(catalogue: DataFrame, cities: DataFrame) -> DataFrame:
    """The stored city nearest to each catalogue entry that has a valid place, whatever their names.

    Responses often carry another name than the catalogue, and repeated cities lie at one place;
    this tells which stored city an entry is.
    """
    entries = catalogue.select("name", "lat", "lon").where(is_place(F.col("lat"), F.col("lon"))).distinct()
    queries = entries.withColumn("at", on_sphere(F.col("lat"), F.col("lon")))
    stored = cities.where(is_place(F.col("lat"), F.col("lon")))
    # Of cities at one place only the lowest id can win.
    points = stored.groupBy("lat", "lon").agg(F.min("city_id").alias("id")).withColumn("at", on_sphere(F.col("lat"), F.col("lon")))
    found = nearest(queries, points, ["name", "lat", "lon"], dims=3)
    named = stored.select(F.col("city_id").alias("id"), F.col("name").alias("city_name"), F.col("country").alias("city_country"))
    chord = F.least(F.col("distance") / 2, F.lit(1.0))
    return found.join(named, "id").select(
        "name", "lat", "lon", F.col("id").alias("city_id"), "city_name", "city_country",
        (2 * EARTH_RADIUS_KM * F.asin(chord)).alias("distance_km"))


# Reference SQL (DuckDB dialect): every entry compared with every stored city.
_HAVERSINE = ("pow(sin(radians(c.lat - e.lat) / 2), 2) + cos(radians(e.lat)) * cos(radians(c.lat)) "
              "* pow(sin(radians(c.lon - e.lon) / 2), 2)")
MATCH_CITIES_BY_PLACE_SQL = f"""
WITH e AS (
  SELECT DISTINCT name, lat, lon FROM city_catalogue WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), d AS (
  SELECT e.*, c.city_id, c.name AS city_name, c.country AS city_country,
         2 * {EARTH_RADIUS_KM} * asin(least(1, sqrt({_HAVERSINE}))) AS distance_km
  FROM e CROSS JOIN cities c WHERE c.lat BETWEEN -90 AND 90 AND c.lon BETWEEN -180 AND 180
)
SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY name, lat, lon ORDER BY round(distance_km, 6), city_id) = 1
"""
