"""Small made-up corpora and readers shared by the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, extra=False):
    """Made-up documents; with `extra`, also columns whose names operators might use inside."""
    sources = sources or ["s"] * len(texts)
    rows = [(i, t, None, s, None if t is None else len(t)) for i, (t, s) in enumerate(zip(texts, sources))]
    df = spark.createDataFrame(rows, SCHEMA)
    if extra:
        for name in ("size", "shard", "block", "bucket", "hash", "score", "words", "planned_id", "copies"):
            df = df.selectExpr("*", f"'x' as {name}")
    return df


def prose(seed: int, words: int, vocabulary: int = 500) -> str:
    """Invented sentences of syllables."""
    draw = random.Random(seed)
    out = []
    for i in range(words):
        w = "".join(draw.choice(["ka", "lo", "mi", "ren", "tu", "sa", "vel"]) for _ in range(1 + draw.randrange(vocabulary) % 4))
        out.append(w + ("." if draw.random() < 0.12 else ""))
    return " ".join(out)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
