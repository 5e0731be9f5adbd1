"""A Merkle manifest: digests that prove which documents a data set holds.

Each document is a leaf. Per source, leaves in the order of their id are hashed three by three
until one digest is left, and the sources' digests likewise give the root of the data set. Whoever
holds the root can check a single document with the few digests beside its way up, its proof.

The tree is built by grouping. A node's rank has one base-3 digit for each level above it; each
`groupBy` takes the lowest digit away and nests the nodes that differed in it below their parent.
Only the nodes of one block (729) nest in one row, so a source of any size stays divided, and one
exchange by block serves all its levels. Block digests are the nodes of the next tier. On the way
back, `transform` and `inline` unfold a block into its nodes with their siblings at hand, so no
node is ever joined to another; a block takes its own proof from the tier above, one row for each.

Null and repeated ids: rows are ordered by id, nulls first, then by digest, and each is a leaf of its
own. A null source is a source. Null fields and empty ones have different digests. An empty table
gives no rows. Further columns of the table are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

ARITY = 3
LEVELS = 6  # levels of the tree that one block holds
BLOCK = ARITY ** LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEP = "array<struct<left:string,right:string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length; `changed` replaces fields by name."""
    fields = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        fields.append(F.when(value.isNull(), F.lit("-")).otherwise(sized))
    return F.sha2(F.concat(*fields), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def numbered(spark: SparkSession, rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's `rank` in its `tree` (from 0, by `order`) and the tree's `size`.

    Rows are sorted across all partitions, and each partition learns how many rows of the same tree
    lie before it, so a tree that holds most rows is still numbered by many tasks.
    """
    place = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = staged(spark, ordered.withColumn("place", place), "merkle-order")
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """Nest nodes (tree, size, rank, digest, item) into one row for each block of their tree."""
    digits = [f"digit{level}" for level in range(LEVELS)]
    rows = nodes.select(
        "tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), "digest", F.col("item").alias("below"),
        *[(F.floor(F.col("rank") / ARITY ** level) % ARITY).cast("int").alias(d) for level, d in enumerate(digits)],
    ).repartition("tree", "block")
    for level, digit in enumerate(digits):
        siblings = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        rows = rows.groupBy("tree", "size", "block", *digits[level + 1:]).agg(siblings.alias("below"))
        # A tree with one node left at this level is finished; its root passes through.
        parent = F.sha2(F.array_join("below.digest", ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > ARITY ** level, parent).otherwise(F.col("below")[0]["digest"]))
    return rows


def _with_proof(level: int):
    """For `transform` over a parent's nodes at `level`: each node and its proof."""
    def step(node: Column, at: Column) -> Column:
        digests = F.col("below.digest")
        siblings = F.struct(
            F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
            F.array_join(F.slice(digests, at + 2, F.lit(ARITY)), "").alias("right"))
        longer = F.concat(F.array(siblings), F.col("proof"))
        proof = F.when(F.col("size") > ARITY ** level, longer).otherwise(F.col("proof"))
        return F.struct(node.digest.alias("digest"), node.below.alias("below"), proof.alias("proof"))

    return step


def _unfolded(blocks: DataFrame, kept: list[str]) -> DataFrame:
    """The nodes (item, digest) of blocks that have a `proof`, each with its own proof."""
    for level in reversed(range(LEVELS)):
        blocks = blocks.select("tree", "size", *kept, F.inline(F.transform("below", _with_proof(level))))
    return blocks.withColumnRenamed("below", "item")


def _tiers(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of these blocks and so on; the last tier has one for each tree."""
    tiers = []
    while True:
        tiers.append(staged(spark, _rolled_up(nodes), "merkle-blocks"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = tiers[-1].select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "digest", F.struct("block").alias("item"))


def _with_proofs(tiers: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """The lowest tier's nodes with their proofs; `tops` is the last tier with a `proof` for each tree."""
    nodes = _unfolded(tops, kept)
    for blocks in reversed(tiers[:-1]):
        above = nodes.select("tree", "item.block", "proof", *kept)
        nodes = _unfolded(blocks.join(above, ["tree", "block"]), kept)
    return nodes


def manifest(spark: SparkSession, docs: DataFrame, copy: str | None = None) -> DataFrame:
    """Digest, proof and roots of every document: (doc_id, leaf, subroot, root, proof).

    `subroot` is the root of the document's source, `root` that of the data set, and `proof` lists,
    level by level from the leaf up, the digests to its left and right. With `copy`, the name of
    a column with each text as it came back from elsewhere, `copy_leaf` is the digest that the
    document has with that text.
    """
    # A null source comes first, and no source has the same name as it.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    copied = leaf_digest(text=F.col(copy)) if copy else F.lit(None).cast("string")
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), copied.alias("copy_leaf"))
    leaves = numbered(spark, leaves, ["doc_id", "digest"]).withColumn("item", F.struct("doc_id", "copy_leaf"))
    tiers = _tiers(spark, leaves)

    sources = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    source_tiers = _tiers(spark, numbered(spark, sources, ["source"]).withColumn("item", F.struct("source")))
    no_steps = F.array().cast(STEP)
    root = source_tiers[-1].withColumns({"root": F.col("digest"), "proof": no_steps})
    roots = _with_proofs(source_tiers, root, ["root"]).select(F.col("item.source").alias("tree"), "root", "proof")
    tops = tiers[-1].withColumn("subroot", F.col("digest")).join(roots, "tree")
    found = _with_proofs(tiers, tops, ["subroot", "root"])
    columns = ["item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof"]
    return found.select(*columns, *(["item.copy_leaf"] if copy else []))


def check_copies(spark: SparkSession, docs: DataFrame, copy: str) -> DataFrame:
    """Whether each document's text in column `copy` is still the one that the manifest proves.

    Returns the manifest's digests, `proof_sha256`, the root that follows from the copy and the
    proof (`folded_root`), and `verified`, true if that is the root of the data set.
    """
    proved = manifest(spark, docs, copy).withColumn("folded_root", folded(F.col("copy_leaf"), F.col("proof")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
