"""Join documents whose sets of five-word runs have a Jaccard similarity of 0.8 or more.

The search follows chosen paths. In each run all sets start together and are split by a token
that each set draws from itself, by an order that depends on the path so far; similar sets
mostly draw the same one. A bucket of few sets is compared pair by pair, by sketches. A larger
one is settled at once if nearly all its sets are near copies of each other: they are one
candidate group, and only the few others are compared with every set. Any other large bucket is
split again, up to `STEPS` times, and sets that stay together even then are taken as one
candidate group. A pair at the threshold stays together in a split with chance 0.8, so runs
are repeated until at most `MISSED` of such pairs never met: eight runs for sets whose buckets
were small or settled at once, more for those that had to be split further.

Candidates only say which texts to bring together. Every similarity is then computed
exactly, group by group; large groups are cut into tiles, and each pair of tiles is a task
of its own. Equal texts take part once.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.components import components
from skyledger.llm.packed import LOWER, mixed, pieces, word_hashes, word_runs
from skyledger.llm.staging import staged

RUN = 5
SIMILAR = 0.8
MISSED = 1e-5  # share of the pairs at the threshold that may stay unfound
STEPS = 4
SMALL = 200  # sets of one bucket that are compared pair by pair
HEADS = 8  # sets that all chunks of a large bucket share
SKETCH = 64
ALIKE = 34  # of the 64 sketch bytes; a pair at the threshold falls below it once in a million
SALTS = 32  # tasks that share the sets of one bucket
TILE_BYTES = 4 << 20

FACTORS = np.random.default_rng(9).integers(1, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)


def runs_needed(steps: int) -> int:
    """Runs after which a pair at the threshold has met, if meeting takes `steps` shared draws."""
    return ceil(log(MISSED) / log(1 - SIMILAR ** steps))


RUNS = runs_needed(STEPS)


def sets_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs and the row of each."""
    return word_runs(*word_hashes(data, offsets, LOWER), RUN)


def _walk(batches):
    """The tokens that each set draws on its path in each run, and its sketch."""
    for batch, data, offsets in pieces(batches):
        runs, row = sets_of(data, offsets)
        if not len(runs):
            continue
        cuts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
        sizes = np.diff(np.append(cuts, len(runs)))
        sketch = np.stack([np.minimum.reduceat(runs * f, cuts) for f in FACTORS], axis=1)
        drawn = np.zeros((len(cuts), RUNS, STEPS), np.uint64)
        for r in range(RUNS):
            drawn[:, r, 0] = path = sketch[:, r]
            for k in range(1, STEPS):
                path = mixed(path, r * STEPS + k)
                drawn[:, r, k] = np.minimum.reduceat(runs * np.repeat(path | np.uint64(1), sizes), cuts)
                path = path + drawn[:, r, k]
        tokens = mixed(drawn).astype(np.uint32).view(np.int32).reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row[cuts])),
             pa.ListArray.from_arrays(pa.array(np.arange(len(cuts) + 1) * (RUNS * STEPS), pa.int32()), pa.array(tokens)),
             pa.array([s.tobytes() for s in mixed(sketch).astype(np.uint8)], pa.binary())], ["doc_id", "tokens", "sketch"])


def labels_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least member of the component of each of n nodes that the edges (a, b) join."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(label, before):
            return label


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """An order of the sets by bucket and id, and for each the first set in it that like sketches join it to."""
    keys, ids = table.column("bucket").to_numpy(), table.column("doc_id").to_numpy()
    order = np.lexsort((ids, keys))
    keys = keys[order]
    sketch = np.frombuffer(b"".join(x.as_py() for x in table.column("sketch")), np.uint8).reshape(-1, SKETCH)[order]
    edges, at, gap = [], np.arange(len(keys)), 0
    while len(at):
        gap += 1
        at = at[at + gap < len(keys)]
        at = at[keys[at] == keys[at + gap]]
        for part in np.array_split(at, len(at) // 200_000 + 1):
            like = part[(sketch[part] == sketch[part + gap]).sum(axis=1) >= ALIKE]
            edges.append(np.stack([like, like + gap]))
    a, b = np.concatenate(edges, axis=1) if edges else np.zeros((2, 0), np.int64)
    return order, labels_of(len(keys), a, b)


def _alike(table: pa.Table) -> pa.Table:
    """Join sets that share a bucket and have like sketches; one edge for each set joined."""
    order, label = _joined(table)
    ids = table.column("doc_id").to_numpy()[order]
    joined = np.flatnonzero(label != np.arange(len(ids)))
    return pa.table([pa.array(ids[joined]), pa.array(ids[label[joined]])], ["a", "b"])


def _headed(table: pa.Table) -> pa.Table:
    """The sets without the copies, each with the least id that it is joined to in its chunk."""
    order, label = _joined(table)
    rows = table.take(pa.array(order))
    rows = rows.append_column("head", rows.column("doc_id").take(pa.array(label)))
    return rows.filter(pc.invert(rows.column("copied"))).select(["path", "sets", "doc_id", "sketch", "head"])


def _compared(sets: DataFrame, rows: int, compare, schema: str) -> DataFrame:
    """Apply `compare` to about `rows` sets, many buckets at a time."""
    return sets.withColumn("part", F.pmod(F.xxhash64("bucket"), F.lit(rows // 200_000 + 1))).groupBy("part").applyInArrow(compare, schema)


def _chunks(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Large buckets cut into buckets of about `SMALL` sets; each also gets copies of the `shared` sets of its path."""
    number = F.ceil(F.col("sets") / SMALL)
    own, columns = F.pmod(F.xxhash64("doc_id"), number), ["path", "sets", "doc_id", "sketch"]
    copies = shared.select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), number - 1)).alias("chunk")).where(F.col("chunk") != own)
    return sets.select(*columns, own.alias("chunk"), F.lit(False).alias("copied")).unionByName(
        copies.withColumn("copied", F.lit(True))).withColumn("bucket", F.xxhash64("path", "chunk"))


def _settle(spark: SparkSession, many: DataFrame, rows: int) -> tuple[list[DataFrame], DataFrame]:
    """Candidate edges within large buckets, and the paths of those in which every pair has met.

    The chunks of a bucket share a few heads, so near copies in different chunks are joined to
    the same head. If no more than `SMALL` sets are outside the largest such group, these are
    compared with all sets of the bucket.
    """
    nth = F.row_number().over(Window.partitionBy("path").orderBy("doc_id"))
    heads = many.withColumn("nth", nth).where(F.col("nth") <= HEADS)
    headed = staged(spark, _compared(_chunks(many, heads), rows, _headed, "path long, sets long, doc_id long, sketch binary, head long"), "headed")
    groups = headed.groupBy("path", "sets", "head").agg(F.count("*").alias("members"))
    largest = groups.groupBy("path", "sets").agg(F.max(F.struct("members", "head")).alias("group"))
    settled = staged(spark, largest.select("path", F.col("group.head").alias("largest"), (F.col("sets") - F.col("group.members")).alias("others"))
                     .where(F.col("others") <= SMALL), "settled")
    others = headed.join(settled, (headed.path == settled.path) & (F.col("head") != F.col("largest")), "left_semi")
    faced = headed.join(settled.where("others > 0"), "path", "left_semi")
    return [headed.select(F.col("doc_id").alias("a"), F.col("head").alias("b")),
            _compared(_chunks(faced, others), 2 * rows, _alike, "a long, b long")], settled.select("path")


def _search(spark: SparkSession, walks: DataFrame, runs: range) -> tuple[list[DataFrame], DataFrame | None]:
    """Candidate edges (a, b) that these runs find, and the ids of sets that one split neither parted nor settled."""
    sets = walks.select("doc_id", "sketch", "tokens", F.explode(F.sequence(F.lit(runs.start), F.lit(runs.stop - 1))).alias("run"))
    sets = sets.withColumn("tokens", F.slice("tokens", F.col("run") * STEPS + 1, STEPS))
    edges, crowded = [], None
    for step in range(1, STEPS + 1):
        sets = sets.withColumn("path", F.xxhash64("run", F.slice("tokens", 1, step)))
        shared = sets.groupBy("path").agg(F.count("*").alias("sets")).where("sets > 1")
        meeting = staged(spark, sets.join(shared, "path"), "buckets")
        few, many = meeting.where(F.col("sets") <= SMALL), meeting.where(F.col("sets") > SMALL)
        n_few, n_many = meeting.agg(F.count_if(F.col("sets") <= SMALL), F.count_if(F.col("sets") > SMALL)).first()
        edges.append(_compared(few.select(F.col("path").alias("bucket"), "doc_id", "sketch"), n_few, _alike, "a long, b long"))
        if n_many and step == 1 and runs.start == 0:  # later splits and runs take what this left
            found, settled = _settle(spark, many, n_many)
            edges += found
            many = many.join(settled, "path", "left_anti")
        if not n_many or many.isEmpty():
            return edges, crowded
        crowded = many.select("doc_id").distinct() if crowded is None else crowded
        sets = many.drop("path", "sets")
    heads = many.groupBy("path").agg(F.min("doc_id").alias("b")).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = many.select("path", F.col("doc_id").alias("a"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return [*edges, salted.join(heads, ["path", "salt"]).select("a", "b")], crowded


def candidate_groups(spark: SparkSession, walks: DataFrame) -> DataFrame:
    """Rows (node, component): texts that may be similar, joined into groups."""
    first = runs_needed(1)
    edges, crowded = _search(spark, walks, range(first))
    if crowded is not None:
        edges += _search(spark, walks.join(crowded, "doc_id", "left_semi"), range(first, RUNS))[0]
    return components(spark, reduce(DataFrame.unionByName, edges))


def _links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, same: bool):
    """Pairs (i, j) of similar sets, i from `left` and j from `right`; in one tile each pair once."""
    tokens = np.concatenate([sets[j] for j in right])
    names, tokens = np.unique(tokens, return_inverse=True)
    sizes = np.array([len(sets[j]) for j in right])
    cuts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    held = np.zeros(len(names) + 1, np.uint8)
    for k, i in enumerate(left):
        own = np.searchsorted(names, sets[i])
        own = own[names[np.minimum(own, len(names) - 1)] == sets[i]]
        held[own] = 1
        start = k + 1 if same else 0
        if start < len(right):
            common = np.add.reduceat(held[tokens[cuts[start]:]], cuts[start:] - cuts[start], dtype=np.int64)
            similar = common >= SIMILAR * (len(sets[i]) + sizes[start:] - common) - 1e-9
            for j in right[start:][similar]:
                yield i, j
        held[own] = 0


def _verify(table: pa.Table) -> pa.Table:
    """Exact links within each pair of tiles: a count for each text, and edges that span the links."""
    sets = []
    for batch, data, offsets in pieces(table.to_batches()):
        runs, row = sets_of(data, offsets)
        edges = np.searchsorted(row, np.arange(batch.num_rows + 1))
        sets += [np.unique(runs[edges[i]:edges[i + 1]]) for i in range(batch.num_rows)]
    ids, side = table.column("doc_id").to_numpy(), table.column("tile").to_numpy()
    low, high, group = (table.column(c).to_numpy() for c in ("low", "high", "component"))
    order = np.lexsort((ids, high, low, group))
    keys = np.stack([group[order], low[order], high[order]])
    cuts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
    count, a, b = np.zeros(len(ids), np.int64), [], []
    for members in np.split(order, cuts[1:]):
        same = low[members[0]] == high[members[0]]
        left, right = (members, members) if same else (members[side[members] == low[members[0]]], members[side[members] == high[members[0]]])
        if len(left) and len(right):
            found = np.array(list(_links(sets, left, right, same)), np.int64).reshape(-1, 2)
            np.add.at(count, found.reshape(-1), 1)
            label = labels_of(len(ids), found[:, 0], found[:, 1]) if len(found) else None
            if label is not None:
                joined = members[label[members] != members]
                a.append(joined)
                b.append(label[joined])
    linked = np.flatnonzero(count)
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b))
    return pa.table(
        [pa.array(np.concatenate([ids[linked], ids[a]])), pa.array(np.concatenate([ids[linked], ids[b]])), pa.array(np.concatenate([count[linked], np.zeros(len(a), np.int64)]))],
        ["a", "b", "links"])


def similar_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) its class and the number of other texts it is similar to.

    A class holds the documents that links connect, and is named by its least id. Equal texts
    are one text: they share class and number of links, and don't count as links. Null
    texts count as empty. Texts of fewer than five words are only like equal texts. Ids are
    whole numbers; repeated ids give repeated rows; extra columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    equal = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(7), F.col("text")).alias("h2")]
    keyed = staged(spark, texts.select("doc_id", *equal), "text-keys")
    firsts = staged(spark, keyed.groupBy("h1", "h2").agg(F.min("doc_id").alias("first")), "distinct-texts")
    binary = texts.select("doc_id", F.col("text").cast("binary").alias("text"))
    walks = binary.mapInArrow(_walk, "doc_id long, tokens array<int>, sketch binary")
    walks = staged(spark, walks.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "paths")
    groups = staged(spark, candidate_groups(spark, walks), "candidates")

    sized = binary.join(groups, F.col("doc_id") == F.col("node")).select("component", "doc_id", "text")
    weights = staged(spark, docs.select("doc_id", F.octet_length("text").alias("bytes")).join(groups, F.col("doc_id") == F.col("node"))
                     .groupBy("component").agg(F.sum("bytes").alias("bytes")), "group-sizes")
    total = weights.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    tiles = (F.col("bytes") / TILE_BYTES).cast("int") + 1
    tiled = sized.join(weights.select("component", tiles.alias("tiles")), "component").withColumn(
        "tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "component", "doc_id", "text", "tile", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    parts = total // (2 * TILE_BYTES) + 1
    checked = staged(spark, paired.withColumn("part", F.pmod(F.xxhash64("component", "low", "high"), F.lit(parts)))
                     .groupBy("part").applyInArrow(_verify, "a long, b long, links long"), "links")
    links = checked.where("links > 0").groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("n_links"))
    classes = components(spark, checked.where("a <> b").select("a", "b")).withColumnRenamed("node", "first")
    named = firsts.join(links, "first", "left").join(classes, "first", "left").select(
        "h1", "h2", F.coalesce("component", "first").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return keyed.join(named, ["h1", "h2"]).select("doc_id", "class_id", "n_links")


def one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without those that are like one with a smaller id, in their own columns."""
    kept = similar_documents(spark, docs).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").select("row.*")
