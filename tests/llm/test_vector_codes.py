import math
import random

import numpy as np
import pytest

from skyledger.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, of_label string"


def plain(rows):
    """Codebooks and codes by loops over Python integers."""
    kept = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    parts = {i: [v[p * width:(p + 1) * width] for p in range(16)] for i, v, _ in kept}
    books = [[parts[i][p] for i, _, _ in kept[:64]] for p in range(16)]

    def near(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = {}
            for i in parts:
                members.setdefault(near(parts[i][p], book)[1], []).append(parts[i][p])
            books[p] = [[sum(c) // len(members[k]) for c in zip(*members[k])] if k in members else e for k, e in enumerate(book)]
    found = {i: [near(parts[i][p], books[p]) for p in range(16)] for i in parts}
    labels = {}
    for i, _, label in kept:
        labels[label] = labels.get(label, 0) + sum(d for d, _ in found[i])
    return books, {i: ("".join(f"{k:02x}" for _, k in found[i]), sum(d for d, _ in found[i]), labels[label]) for i, _, label in kept}


@pytest.mark.parametrize("count,size", [(3, 1.0), (150, 1.0), (90, 90_000.0)])
def test_codes_equal_the_plain_definition(spark, count, size):
    """With odd rows: null and broken vectors, repeated ones, null labels; large values need several limbs."""
    draw = random.Random(count)
    f32 = lambda x: float(np.float32(x))
    rows = [(i * 3, [f32(draw.uniform(-size, size)) for _ in range(32)], draw.choice([None, 1, 2])) for i in range(count)]
    rows += [(1000 + i, rows[0][1], None) for i in range(5)]
    rows += [(-3, None, 1), (-2, [None] + [0.0] * 31, 1), (-1, [math.nan] + [0.0] * 31, None), (-4, [math.inf] * 32, 2)]
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    coded, books = vector_codes.compress(spark, df)
    want_books, want = plain(rows)
    assert books.tolist() == want_books
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in coded.collect()} == want


def test_products_are_exact_beyond_floating_point():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-2 ** 29, 2 ** 29, (40, 7)), draw.integers(-2 ** 29, 2 ** 29, (7, 30))
    assert (vector_codes.exact_product(a, b) == a @ b).all()


def test_vectors_that_cannot_be_coded_stay(spark):
    rows = [(1, [0.5] * 32, 1), (2, [0.5] * 48, 1), (3, [1e30] * 32, 1), (4, [], None), (5, [1.0], 1)]
    coded, _ = vector_codes.compress(spark, spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA))
    assert {r["vec_id"]: r["error"] for r in coded.collect()} == {1: 0, 2: None, 3: None, 4: None, 5: None}


def test_without_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(spark, empty)[0].collect() == []
    assert vector_codes.compress(spark, spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA))[0].collect() == []
