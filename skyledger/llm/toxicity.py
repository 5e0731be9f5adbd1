"""Toxicity by a weighted lexicon that is learned from labels and matched by Aho-Corasick.

Texts are folded first: lower case, look-alike letters of other alphabets to Latin, digits and
signs that stand for letters to those letters, punctuation to spaces. Lexicon entries are
whole words and word beginnings that mark toxic documents; a beginning stands for all its
inflected forms. Words that begin like an entry but occur in clean documents are exceptions,
and so are phrases that the caller names: a match inside an exception doesn't count.

A text's score is the sum of its matches' weights, divided by its number of words.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED = 20_000  # labelled documents to learn from, at most
SUPPORT = 3  # toxic documents that an entry must occur in
WEIGHT = 3.0  # least log odds of an entry
RATE = 0.04  # weight per word at which a text is as likely toxic as not
STEMS = range(4, 9)  # lengths of word beginnings

LOOK_ALIKES = dict(zip(
    "аеорсухіјѕԁαορεικν",
    "aeopcyxijsdaopeikv"))
STANDS_FOR = dict(zip("0134578@$", "oieastbas"))
PUNCTUATION = dict.fromkeys("\t\n\r\x0b\x0c.,;:!?\"'`()[]{}<>|/\\*#%&+=~^_-", " ")
FOLD = str.maketrans(LOOK_ALIKES | STANDS_FOR | PUNCTUATION)


def fold(text: str) -> str:
    """Folded text with a space at either end."""
    return f" {text.lower().translate(FOLD)} "


def _features(text: str) -> set[str]:
    words = {f" {w} " for w in set(fold(text).split())}
    return words | {w[:n + 1] for w in words for n in STEMS if len(w) - 2 >= n}


def _count(batches):
    """Documents that hold each feature, by label; summed up over each batch before it leaves."""
    for batch in batches:
        counts = Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts.update((f, toxic) for f in _features(text))
        keys = list(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()), pa.array(list(counts.values()), pa.int64())],
            ["feature", "toxic", "docs"])


def learn_lexicon(labelled: DataFrame) -> tuple[dict[str, float], set[str]]:
    """Weights of lexicon entries and the exceptions, from rows of (doc_id, text, toxic).

    The rows are a bounded sample (`labelled_sample`), and so are the entries and exceptions
    that the driver gets.
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad:
        return {}, set()
    counts = (
        rows.mapInArrow(_count, "feature string, toxic int, docs long")
        .groupBy("feature").agg(F.sum(F.when(F.col("toxic") == 1, F.col("docs")).otherwise(0)).alias("bad"),
                                F.sum(F.when(F.col("toxic") == 0, F.col("docs")).otherwise(0)).alias("good"))
        .withColumn("weight", F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1)))
    )
    support = min(SUPPORT, bad)
    found = counts.where((F.col("bad") >= support) & (F.col("weight") >= min(WEIGHT, math.log(good + 1))))
    entries = {r["feature"]: r["weight"] for r in found.collect()}
    short = {f: w for f, w in entries.items() if not any(f[:n] in entries for n in range(STEMS.start + 1, len(f)))}
    whole = F.col("feature").endswith(" ")
    exceptions = set()
    if short:
        stem = F.exists(F.transform(F.array(*[F.lit(n + 1) for n in STEMS]), lambda n: F.substring("feature", F.lit(1), n)),
                        lambda s: s.isin(list(short)))
        exceptions = {r["feature"] for r in counts.where(whole & (F.col("weight") < 0)).where(stem).collect()}
    return short, exceptions


def _automaton(entries: dict[str, float], exceptions) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in entries.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase.strip()} ", (len(phrase.strip()) + 2, None))
    if len(found):
        found.make_automaton()
    return found


def score_text(text: str, found: ahocorasick.Automaton) -> tuple[float, int]:
    """Score from 0 to 1 and number of matches."""
    if not len(found):
        return 0.0, 0
    folded = fold(text)
    hits, spared = [], []
    for end, (length, weight) in found.iter(folded):
        (hits if weight is not None else spared).append((end - length + 1, end, weight))
    if spared:
        # A match is spared if an exception that starts no later reaches its end.
        spared.sort()
        starts, reached = [a for a, _, _ in spared], list(accumulate((b for _, b, _ in spared), max))
        hits = [h for h in hits if (i := bisect_right(starts, h[0])) == 0 or reached[i - 1] < h[1]]
    if not hits:
        return 0.0, 0
    rate = sum(h[2] for h in hits) / max(1, len(folded.split()))
    return rate / (rate + RATE), len(hits)


def _scored(rows: DataFrame, labelled: DataFrame, exceptions: tuple[str, ...], schema: str) -> DataFrame:
    """Add score and number of matches to rows that have a `text` column."""
    entries, clean = learn_lexicon(labelled)
    spared = clean | set(exceptions)

    def score(batches):
        found = _automaton(entries, spared)
        for batch in batches:
            scored = [score_text(t or "", found) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array([s for s, _ in scored], pa.float64()), pa.array([n for _, n in scored], pa.int64())],
                [*(c for c in batch.schema.names if c != "text"), "score", "matches"])

    return rows.mapInArrow(score, f"{schema}, score double, matches long")


def score_toxicity(docs: DataFrame, labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> DataFrame:
    """Per document of (doc_id, text) its score, the verdict and the number of matches.

    `labelled` holds rows of (text, toxic) to learn from. Null and empty texts score 0.
    Repeated ids are scored row by row; extra columns are ignored; without a toxic example
    every text scores 0.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _scored(docs.select("doc_id", "text"), labelled, exceptions, f"doc_id {kind}").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labelled: DataFrame, exceptions: tuple[str, ...] = ()) -> DataFrame:
    """The documents that score below 0.5, in their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}"
    return _scored(rows, labelled, exceptions, schema).where("score < 0.5").select("row.*")


def labelled_sample(docs: DataFrame, labels: DataFrame, keep, most: int = LABELLED) -> DataFrame:
    """Texts and labels of at most `most` labelled documents for which `keep` holds.

    The ids are bounded, so they are broadcast and only their texts are read on.
    """
    chosen = labels.where("toxic is not null").where(keep).select(F.col("doc_id").alias("id"), "toxic").orderBy(F.xxhash64("id"), "toxic").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "text", "toxic")
