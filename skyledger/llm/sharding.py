"""Shards of near equal bytes by histogram sort.

Documents are ordered by the hash of their text, then by the hash of their id, so equal
texts lie together. The boundaries between shards are found by counting: each round puts
probes between the nearest known boundaries, counts the exact bytes below every probe in one
distributed aggregation, and narrows the search to the gap that holds the target, until a
boundary is within the tolerance or the gap holds a single text. Only then are documents
moved, once, to the shard they belong to. Equal texts, null and empty ones among them, share a
shard, and the boundary moves to their nearer end; only a text whose copies outweigh a shard is
divided, by the second part of the key.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

LOW, HIGH = -(1 << 63), 1 << 63
PROBES = 256
TOLERANCE = 0.002
ROWS_PER_CELL = 50_000


@dataclass(frozen=True)
class Search:
    """The gap [low, high) that holds one boundary, in the hash or, within one hash, in the id."""

    target: float
    below_low: int
    below_high: int
    low: int = LOW
    high: int = HIGH
    hash: int | None = None
    done: int | None = field(default=None)

    def step(self) -> int:
        return max(1, -(-(self.high - self.low) // PROBES))

    def settled(self, tolerance: float, share: float) -> "Search":
        """Fix the boundary at the nearer end when it is close enough or the gap can't narrow."""
        low_off, high_off = self.target - self.below_low, self.below_high - self.target
        narrow = self.high - self.low <= 1
        if min(low_off, high_off) > tolerance and narrow and self.hash is None and self.below_high - self.below_low > share:
            return replace(self, hash=self.low, low=LOW, high=HIGH)
        if min(low_off, high_off) <= tolerance or narrow:
            return replace(self, done=self.low if low_off <= high_off else self.high)
        return self

    def boundary(self) -> tuple[int, int]:
        return (self.done, LOW) if self.hash is None else (self.hash, self.done)


def _probe_of(searches: list[Search]) -> Column:
    """For a row inside some gap, the gap's number and the probe interval that the row is in."""
    found = []
    for gap in dict.fromkeys((s.hash, s.low, s.high) for s in searches):
        number = next(i for i, s in enumerate(searches) if (s.hash, s.low, s.high) == gap)
        key = "text_hash" if gap[0] is None else "id_hash"
        inside = (F.col(key) >= gap[1]) & (F.col(key) <= gap[2] - 1)
        if gap[0] is not None:
            inside &= F.col("text_hash") == gap[0]
        # Differences of two longs can pass the range of a long; decimals hold them exactly.
        offset = F.col(key).cast("decimal(20,0)") - F.lit(gap[1]).cast("decimal(20,0)")
        slot = F.floor(offset / F.lit(searches[number].step()).cast("decimal(20,0)")).cast("int")
        found.append(F.when(inside, F.struct(F.lit(number).alias("gap"), slot.alias("probe"))))
    return F.coalesce(*found)


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """Boundaries (text hash, id hash) that cut rows of (text_hash, id_hash, size) into shards.

    Each round brings at most `shards` times `PROBES` sums to the driver.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    share = total / shards
    searches = [Search(share * i, 0, total) for i in range(1, shards)]
    while open_ := [s for s in searches if s.done is None]:
        counted = (
            keyed.withColumn("at", _probe_of(open_)).where("at is not null")
            .groupBy("at").agg(F.sum("size").alias("size"), F.min("text_hash").alias("first"), F.max("text_hash").alias("last"),
                               F.count("*").alias("rows")).collect()
        )
        sums: dict[int, dict[int, tuple]] = {}
        for row in counted:
            sums.setdefault(row["at"]["gap"], {})[row["at"]["probe"]] = (row["size"], row["rows"], row["first"], row["last"])
        gaps = [(s.hash, s.low, s.high) for s in open_]
        narrowed = []
        for s in searches:
            if s.done is None:
                below, step = s.below_low, s.step()
                for probe, (size, rows, first, last) in sorted(sums.get(gaps.index((s.hash, s.low, s.high)), {}).items()):
                    if below + size >= s.target:
                        low = s.low + probe * step
                        s = replace(s, low=low, high=min(low + step, s.high), below_low=below, below_high=below + size)
                        if s.hash is None and first == last:
                            s = replace(s, low=first, high=first + 1)
                        break
                    below += size
                else:
                    s = replace(s, done=s.low)
                if s.done is None:
                    s = s.settled(total if rows == 1 else tolerance * share, share)
            narrowed.append(s)
        searches = narrowed
    return sorted(s.boundary() for s in searches)


def shard_of(boundaries: list[tuple[int, int]]) -> Column:
    """Number of boundaries at or below a row's key."""
    at = lambda h, i: (
        (F.col("text_hash") > h) | ((F.col("text_hash") == h) & (F.col("id_hash") >= i))
        if h < HIGH and i < HIGH
        else (F.col("text_hash") > h if h < HIGH else F.lit(False))
    )
    return sum((at(h, i).cast("int") for h, i in boundaries), F.lit(0))


def _keys(text: Column) -> list[Column]:
    return [
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
        F.xxhash64(F.lit(1), F.col("doc_id")).alias("id_hash"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
    ]


def shard_plan(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document of (doc_id, text) its size, text checksum, shard and slot in the shard.

    A document weighs its UTF-8 bytes plus 8; null texts weigh 8 and share the checksum of
    the empty text. Slots count from 0 without gaps. They are numbered cell by cell, so no
    task orders a whole shard. Repeated rows get slots of their own; extra columns are ignored; an
    empty table gives an empty plan.
    """
    text = F.col("text")
    keyed = staged(spark, docs.select(
        "doc_id", F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), *_keys(text)), "shard-keys")
    cells = max(1, keyed.count() // (shards * ROWS_PER_CELL))
    placed = keyed.withColumn("shard", shard_of(find_boundaries(keyed, shards))).withColumn(
        "cell", F.pmod("id_hash", F.lit(cells)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows")).select(
        "shard", "cell", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "cell").orderBy("text_hash", "id_hash")
    return (
        placed.withColumn("place", F.row_number().over(within))
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, docs: DataFrame, shards: int = 24) -> DataFrame:
    """The documents with a `shard` column, moved once so that each shard lies in few files.

    An input column named `shard` is replaced. Write the result with
    `partitionBy("shard")` for one folder per shard.
    """
    boundaries = find_boundaries(staged(spark, docs.select(*_keys(F.col("text"))), "shard-keys"), shards)
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"), *_keys(F.col("text")))
    return rows.select("row", shard_of(boundaries).alias("shard")).hint("rebalance", "shard").select("row.*", "shard")
