"""Remove personal data and the terms around it that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by their form. Each distinct one
is an entity to protect. Hiding it isn't enough where other terms point to it, such as the name
that always stands next to an address. How strongly a term reveals an entity follows from the corpus:
an entity that is seen with probability p carries -log2(p) bits, and a term that occurs near it
together_n out of n times gives away all of them but log2(n / together_n). Near an entity, terms
that leave at most one bit open are removed, and those that leave at most two are replaced by
what kind of term they are. A term must occur near the entity in three different contexts, so that
copies of one passage are no evidence.

Terms are runs of ASCII letters and digits and of any characters beyond ASCII, in lower case. Near means
within 80 characters. All texts are read and counted whole.

Null and empty texts hold nothing and become empty. Repeated ids are rows of their own. An empty
table gives no rows. Further columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import packed
from skyledger.llm.staging import staged

NEAR = 80  # characters on either side of an entity
CONTEXTS = 3  # different contexts in which a term must occur with an entity
REMOVED_BITS = 1.0
GENERALISED_BITS = 2.0
BLOCK = 16  # pieces of text whose terms are counted together before they are sent

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Digits are taken whole, which finds the same and takes linear time on long runs of them.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

SPANS = "array<struct<kind:string,start:int,end:int>>"
FOUND = f"doc_id long, text string, base {SPANS}, near array<struct<entity:long,context:long,term:long,start:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where the next local part may start
    for found in DOMAIN.finditer(text):
        before = text[free:found.start()]
        local = len(before) - len(before.rstrip(LOCAL))
        free = found.end() if local else found.start() + 1
        if local:
            yield found.start() - local, found.end()


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    for found in ADDRESS.finditer(text):
        parts = [p.lstrip("0") for p in found[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield found.span()


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if c in "0123456789"]


def _cards(text: str) -> Iterator[tuple[int, int]]:
    """Numbers of card length whose check digit is right."""
    for found in CARD.finditer(text):
        digits = _digits(found[0])[::-1]
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        if len(digits) <= 19 and (sum(digits[::2]) + doubled) % 10 == 0:
            yield found.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for found in PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            yield found.span()


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """Personal data in a text as (kind, start, end), by kind, then start."""
    finders = {"email": _emails, "ip": _addresses, "card": _cards, "phone": _phones}
    return [(kind, start, end) for kind in KINDS for start, end in finders[kind](text)]


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _term_hashes(terms: list[str]) -> list[int]:
    """Hashes of single terms, equal to those that counting whole texts gives."""
    data, offsets = packed.column_bytes(pa.array([t.encode() for t in terms], pa.binary()))
    return packed.word_hashes(data, offsets, space=SEPARATES)[0].view(np.int64).tolist()


def _terms_near(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Whole terms within reach of an entity."""
    places = []
    for low, high in ((max(0, start - NEAR), start), (end, min(len(text), end + NEAR))):
        for term in TERM.finditer(text, low, high):
            cut = term.start() == low > 0 and TERM.match(text[low - 1]) or term.end() == high < len(text) and TERM.match(text[high])
            if not cut:
                places.append(term.span())
    return places


def _near(text: str, entities: list[tuple[str, int, int]]) -> list[dict]:
    """Terms near the entities, each place once for an entity, with the context it stands in."""
    rows = {}
    for kind, start, end in entities:
        value = text[start:end].lower() if kind == "email" else "".join(map(str, _digits(text[start:end]))) if kind != "ip" else text[start:end]
        entity = _hash(f"{kind}:{value}")
        places = [p for p in _terms_near(text, start, end) if not any(p[0] < e and s < p[1] for _, s, e in entities)]
        context = _hash(" ".join(text[s:e] for s, e in places).translate(LOWER))
        for place in places:
            rows.setdefault((entity, *place), context)
    hashes = _term_hashes([text[s:e] for _, s, e in rows])
    return [{"entity": entity, "context": context, "term": term, "start": start, "end": end}
            for ((entity, start, end), context), term in zip(rows.items(), hashes)]


def _found(batches):
    kinds = {name: pa.struct(fields) for name, fields in {
        "base": [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())],
        "near": [("entity", pa.int64()), ("context", pa.int64()), ("term", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]}.items()}
    for batch in batches:
        base, near = [], []
        for text in batch.column("text"):
            text = text.as_py()
            entities = find_entities(text)
            base.append([dict(zip(("kind", "start", "end"), e)) for e in entities])
            near.append(_near(text, entities) if entities else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("kept"), pa.array(base, pa.list_(kinds["base"])), pa.array(near, pa.list_(kinds["near"]))],
            ["doc_id", "text", "base", "near"])


def _term_counts(batches):
    """How often each term occurs, summed up over blocks of text."""
    def summed(held):
        terms, places = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
        counts = np.bincount(places, np.concatenate([c for _, c in held])).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

    held = []
    for _, data, offsets in packed.pieces(batches):
        held.append(np.unique(packed.word_hashes(data, offsets, space=SEPARATES)[0], return_counts=True))
        if len(held) == BLOCK:
            yield summed(held)
            held = []
    if held:
        yield summed(held)


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that give an entity away: (entity, term, open_bits).

    `near` lists terms near entities (entity, context, term), `texts` has all texts of the corpus.
    """
    together = near.groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.count_distinct("context").alias("contexts")).where(F.col("contexts") >= CONTEXTS)
    binary = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = binary.mapInArrow(_term_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    open_bits = F.log2(F.col("n") / F.col("together"))
    return together.join(counts, "term").select("entity", "term", open_bits.alias("open_bits")).where(F.col("open_bits") <= GENERALISED_BITS)


def find_disclosures(spark: SparkSession, docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Personal data of each document and the terms that reveal it: (doc_id, text, base, added).

    `base` and `added` list spans of code points, (kind, start, end), by kind, then start; the
    kinds of `added` are `generalised` and `removed`. `text` is null unless asked for.
    """
    text = F.coalesce("text", F.lit(""))
    kept = text if with_text else F.lit(None).cast("string")
    found = docs.select(F.col("doc_id").cast("long"), text.alias("text"), kept.alias("kept")).mapInArrow(_found, FOUND)
    found = staged(spark, found.withColumn("row", F.monotonically_increasing_id()), "personal-data")

    near = found.select("row", F.inline("near"))
    reveals = near.join(revealing_terms(near, docs), ["entity", "term"])
    spans = reveals.groupBy("row", "start", "end").agg(F.min("open_bits").alias("open_bits"))
    kind = F.when(F.col("open_bits") <= REMOVED_BITS, "removed").otherwise("generalised")
    added = spans.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(kind.alias("kind"), "start", "end"))).alias("added"))
    return found.join(added, "row", "left").select(
        "doc_id", "text", "base", F.coalesce("added", F.array().cast(SPANS)).alias("added"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced; spans that overlap are replaced together."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            term = text[start:end]
            general = "number" if term.isdigit() else "name" if term[:1].isupper() else "term"
            out += [text[at:start], "" if kind == "removed" else f"<{general if kind == 'generalised' else kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def sanitise(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without personal data and without the terms that reveal it."""
    @F.pandas_udf("string")
    def clean(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, [(s["kind"], s["start"], s["end"]) for s in found]) for t, found in zip(text, spans)], dtype=object)

    found = find_disclosures(spark, docs, with_text=True)
    return found.select("doc_id", clean("text", F.concat("base", "added")).alias("text"))
