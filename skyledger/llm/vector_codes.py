"""Compress vectors to short codes by exact integer product quantisation.

Components become integers (256 times the value, rounded down), each vector is cut into equal parts,
and each part is replaced by the number of the nearest entry in that position's codebook. The
codebooks are fitted over all vectors in a few rounds. All arithmetic is on integers, so codes and
errors are the same on any machine and partitioning.

The distances come from matrix products. These run in floating point, where they are fast, without
rounding: integers are split into limbs so narrow that each product's sums stay below 2**53, and the
limbs' products are put together again in 64-bit integers. Of equally near entries the first wins.

Null vectors and those with a null, infinite or undefined component are dropped. Vectors that
can't be coded stay, with a null code and error: those of another length than the first by id, and
those with components too large for distances in 64 bits (beyond 524,000 for 64 components). Repeated
ids are rows of their own, null ids come last. Further columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.staging import staged

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
ROWS = 2048  # vectors compared with the codebooks at once


def _limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as floats of `bits` bits each, lowest first; the last one carries the sign."""
    count = max(1, math.ceil(int(np.abs(x).max(initial=0)).bit_length() / bits))
    low = [(x >> bits * i & (1 << bits) - 1).astype(float) for i in range(count - 1)]
    return [*low, (x >> bits * (count - 1)).astype(float)]


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix product of 64-bit integers, exact wherever the result fits into 64 bits."""
    bits = (52 - a.shape[-1].bit_length()) // 2
    total = np.int64(0)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total = total + ((x @ y).astype(np.int64) << bits * (i + j))
    return total


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts [position, vector, component]: the nearest entry of the position's book and its squared distance."""
    offsets = (books ** 2).sum(axis=2)[:, None, :] - 2 * exact_product(parts, books.transpose(0, 2, 1))
    codes = offsets.argmin(axis=2)
    return codes, (parts ** 2).sum(axis=2) + np.take_along_axis(offsets, codes[:, :, None], 2)[:, :, 0]


def _parts(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as integers [position, vector, component]."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), PARTS, -1).transpose(1, 0, 2)


def _blocks(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            block = batch.slice(start, ROWS)
            yield block, _parts(block.column("embedding"))


def _within(reach: float) -> Column:
    """All components exist and are smaller than `reach` in size."""
    return F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(reach), F.lit(False)))


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them."""
    def sums(batches):
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, parts in _blocks(batches):
            codes, _ = nearest(parts, books)
            places = np.broadcast_to(np.arange(PARTS)[:, None], codes.shape), codes
            np.add.at(count, places, 1)
            np.add.at(total, places, parts)
        position, entry = np.nonzero(count)
        components = pa.array(total[position, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(position, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[position, entry]), components],
            ["position", "entry", "members", "total"])

    partial = vectors.select("embedding").mapInArrow(sums, "position int, entry int, members long, total array<long>")
    total = [F.sum(F.col("total")[i].cast("decimal(38,0)")).cast("decimal(38,0)") for i in range(books.shape[2])]
    # One row for each entry of the codebooks, whatever the number of vectors.
    rows = partial.groupBy("position", "entry").agg(F.sum("members").alias("members"), F.array(*total).alias("total")).collect()
    refined = books.copy()
    for row in rows:
        refined[row["position"], row["entry"]] = [int(t) // row["members"] for t in row["total"]]
    return refined


def fit_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks [position, entry, component], started from the vectors of the lowest ids."""
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(ENTRIES).collect()
    books = _parts(pa.array([list(r["embedding"]) for r in first], pa.list_(pa.float64())))
    for _ in range(rounds):
        books = _refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Code (two hex digits a part) and squared error of vectors that fit the codebooks."""
    def coded(batches):
        for block, parts in _blocks(batches):
            codes, errors = nearest(parts, books)
            text = codes.T.astype(np.uint8).tobytes().hex()
            text = [text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)]
            yield pa.RecordBatch.from_arrays(
                [block.column("vec_id"), block.column("label"), pa.array(text, pa.string()), pa.array(errors.sum(axis=0))],
                ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.select("vec_id", "label").dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, (vec_id, label, code, error, label_error), and the codebooks.

    `label_error` is the error of all vectors with the same label; null is a label too.
    """
    whole = vectors.where(_within(math.inf)).select("vec_id", "label", "embedding")
    sized = whole.where((F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0))
    first = sized.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    if first is None:
        none = whole.select("vec_id", "label", F.lit(None).cast("string").alias("code"), *[F.lit(None).cast("long").alias(c) for c in ("error", "label_error")])
        return none, np.zeros((PARTS, 0, 0), np.int64)
    length = first[0]
    fits = (F.size("embedding") == length) & _within(math.isqrt((2 ** 63 - 1) // length) // 2 / SCALE)
    fitting = whole.where(fits)
    books = fit_codebooks(fitting)
    others = whole.where(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    coded = staged(spark, encode(fitting, books).unionByName(others), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of_label"])).drop("of_label"), books
