"""Find benchmark items inside training documents by containment of word runs.

An item is short and a document may be long, so their likeness as a whole says little.
Items are partitioned by size, and for each size class documents are seen through
overlapping windows little longer than the items of the class. An item that lies in a document
lies within one window, and shares one of `HASHES` MinHash values with it almost surely:
at a containment of 0.8 one item in 25,000 is missed. Every candidate is then checked by the
exact share of the item's runs of five words that the whole document holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.packed import LOWER, pieces, word_hashes, word_runs

RUN = 5
CONTAINED = 0.8
HASHES = 48
ITEMS = 20_000  # items searched for in one pass over the documents; more items take more passes

# ASCII letters and digits make words, as do the bytes of other alphabets.
SEPARATES = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and the row of each."""
    words, rows = word_hashes(data, offsets, LOWER, SEPARATES)
    return word_runs(words, rows, RUN)


class ItemIndex:
    """MinHash values of benchmark items by size class."""

    def __init__(self, ids: list, texts: list[bytes]):
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
        runs, row = runs_of(np.frombuffer(b"".join(texts), np.uint8), offsets)
        edges = np.searchsorted(row, np.arange(len(ids) + 1))
        self.ids = ids
        self.runs = [np.unique(runs[edges[i]:edges[i + 1]]) for i in range(len(ids))]
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        sizes: dict[int, list[int]] = {}
        for i, own in enumerate(self.runs):
            if len(own):
                sizes.setdefault(len(own).bit_length() - 1, []).append(i)
        for size, members in sizes.items():
            tables = []
            for factor in FACTORS:
                least = np.array([(self.runs[i] * factor).min() for i in members])
                order = np.argsort(least)
                tables.append((least[order], np.array(members)[order]))
            self.classes[2 << size] = tables

    def candidates(self, runs: np.ndarray, row: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of (row, item) that share a MinHash value in some window."""
        found: set[tuple[int, int]] = set()
        if not len(runs):
            return found
        row_start = np.searchsorted(row, row)
        cuts = {stride: np.flatnonzero((np.arange(len(runs)) - row_start) % stride == 0) for stride in self.classes}
        for k, factor in enumerate(FACTORS):
            ranked = runs * factor
            for stride, tables in self.classes.items():
                cut = cuts[stride]
                least = np.minimum.reduceat(ranked, cut)
                joined = least.copy()
                same = row[cut[1:]] == row[cut[:-1]]
                joined[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                values, members = tables[k]
                low, high = np.searchsorted(values, joined, "left"), np.searchsorted(values, joined, "right")
                for w in np.flatnonzero(high > low):
                    found.update((int(row[cut[w]]), int(i)) for i in members[low[w]:high[w]])
        return found

    def contained(self, runs: np.ndarray, row: np.ndarray) -> list[tuple[int, int, float]]:
        """(row, item, containment) of the items that rows really hold."""
        out, own, at = [], None, -1
        for r, i in sorted(self.candidates(runs, row)):
            if r != at:
                at, own = r, runs[np.searchsorted(row, r):np.searchsorted(row, r, "right")]
            share = float(np.isin(self.runs[i], own).mean())
            if share >= CONTAINED:
                out.append((r, i, share))
        return out


def find_items(docs: DataFrame, benchmark: DataFrame, items_per_pass: int = ITEMS) -> DataFrame:
    """Pairs (doc_id, item_id, containment) of documents and benchmark items that they hold.

    `docs` has (doc_id, text), `benchmark` has (item_id, text). Items are taken in passes of
    bounded size, each against all documents. Null texts, and items of fewer than five words,
    match nothing. Repeated ids give a pair for each row; extra columns are ignored.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {doc_kind}, item_id {item_kind}, containment double"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    passes = -(-items.count() // items_per_pass)
    found = None
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(passes)) == number).collect()
        index = ItemIndex([r["item_id"] for r in part], [bytes(r["text"]) for r in part])

        def search(batches, index=index):
            for batch, data, offsets in pieces(batches):
                hits = index.contained(*runs_of(data, offsets))
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([r for r, _, _ in hits])), pa.array([index.ids[i] for _, i, _ in hits], items_type),
                         pa.array([s for _, _, s in hits], pa.float64())], ["doc_id", "item_id", "containment"])

        items_type = pa.string() if item_kind == "string" else pa.int64() if item_kind == "bigint" else pa.int32()
        hits = texts.mapInArrow(search, schema)
        found = hits if found is None else found.unionByName(hits)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, in their own columns."""
    tainted = find_items(docs, benchmark).select(F.col("doc_id").alias("tainted_id")).distinct()
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return rows.join(tainted, F.col("doc_id") == F.col("tainted_id"), "left_anti").select("row.*")
