"""Mix sources to target weights: capped water-filling, then seeded repetition of documents.

Each source gets a share of the budget by weight. No source may be repeated more than
`max_epochs` times; what it cannot take is shared among the others by weight, until no
source is above its cap. A source's target is then met with whole repetitions of all its
documents plus one more repetition of a seeded sample, whose last document is cut short so
that the words taken equal the target to the word.

Everything is DataFrame expressions. The sample is cut by a histogram over hash cells, so
only the documents of one cell per source, one in `CELLS`, are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.staging import staged
from skyledger.llm.words import word_count

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
CELLS = 1 << 14


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Per source its size and target, from rows of (source, size).

    Sources take the weights in turn, ordered by code point with null last. The budget is
    the sum of all sizes. Sources are few beside documents, so they are ordered in one task.

    A source is capped when its cap per weight lies below the level that the budget left by
    the sources with lower caps per weight would reach; one ordered pass finds them all.
    """
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * max_epochs)
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "position")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    from_here = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(from_here)
    filled = ranked.withColumn("level", level).withColumn("capped", F.col("cap") / F.col("weight") <= F.col("level"))
    final_level = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return filled.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(F.col("weight") * final_level).alias("target"),
    )


def mix_sources(
    spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS, seed: int = 17,
) -> DataFrame:
    """Per document of (doc_id, source, text): size, source_size, target and the words taken.

    Null texts and texts without words have size 0 and are never taken. Repeated ids are
    separate documents. The same seed and documents give the same mix on any cluster.
    Extra columns are ignored; an empty table gives an empty mix.
    """
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = staged(spark, docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        draw.alias("draw"), F.pmod(F.shiftrightunsigned(draw, 40), F.lit(CELLS)).cast("int").alias("cell"),
    ), "mixing-sizes")
    per_cell = sized.groupBy("source", "cell").agg(F.sum("size").alias("size"))
    targets = source_targets(per_cell, weights, max_epochs).select(
        "source", "source_size", "target",
        F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0)).cast("long").alias("epochs"),
    ).withColumn("quota", F.round("target").cast("long") - F.col("epochs") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    below = per_cell.withColumn("below", F.coalesce(F.sum("size").over(running), F.lit(0)))
    a, b = below.alias("a"), targets.alias("b")
    plan = (
        a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")))
        .groupBy("b.source", "source_size", "target", "epochs", "quota")
        .agg(F.max_by(F.struct("cell", "below"), F.when(F.col("below") <= F.col("quota"), F.col("cell"))).alias("cut"))
        .select(
            F.col("source").alias("planned"), "source_size", "target", "epochs",
            F.col("cut.cell").alias("cut_cell"), (F.col("quota") - F.col("cut.below")).alias("left"),
        )
    )
    marked = sized.join(plan, F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
    at_cut = F.col("cell") == F.col("cut_cell")
    in_order = Window.partitionBy("source").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cut = marked.where(at_cut).withColumn("extra", F.greatest(F.lit(0), F.least(F.col("size"), room)))
    rest = marked.where(~at_cut).withColumn("extra", F.when(F.col("cell") < F.col("cut_cell"), F.col("size")).otherwise(F.lit(0)))
    return cut.unionByName(rest).select(
        "doc_id", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken"), "source",
    )


def repetitions(taken: Column, size: Column) -> Column:
    """Whole copies of a document that come nearest to the words taken from it."""
    return F.coalesce(F.round(F.try_divide(taken, size)), F.lit(0)).cast("int")


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, each as often as the mix takes it, in their own columns.

    Rows with equal ids must be equal, as repetitions of one document are; each such row
    stands for itself.
    """
    plan = mix_sources(spark, docs, **options)
    copies = (
        plan.withColumn("copies", repetitions(F.col("taken"), F.col("size")))
        .groupBy(F.col("doc_id").alias("planned_id"))
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    )
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    repeated = F.expr("explode(sequence(1, cast(greatest(1, round(copies / rows)) as int)))")
    return (
        rows.join(copies.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("planned_id")))
        .select("row", repeated.alias("copy")).select("row.*")
    )
