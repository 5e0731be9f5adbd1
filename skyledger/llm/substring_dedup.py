"""Remove long byte strings that also start in an earlier document.

Every suffix of every text, seen to a depth of `LENGTH` bytes, is sorted among those that could
equal it. Suffixes are dealt into buckets by their anchor, the least hashed gram within that
depth: equal suffixes have equal anchors, and neighbouring suffixes mostly share theirs, so they
travel together as one short piece of text instead of one string each. One bucket is sorted at a
time. The number of buckets follows the size of the corpus. A gram that anchors too many suffixes for
one bucket gives way to the longer context around it, so buckets stay small in a large corpus too.
Pieces that are equal within a batch of documents are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import BLOCK_BYTES, blocked, packed, unpacked
from skyledger.llm.packed import mixed, pieces, range_hashes, spans

LENGTH = 50
GRAM = 8
CONTEXT = (LENGTH + GRAM) // 2  # any string of `LENGTH` bytes holds this many from or up to a gram in it
HEAVY = 4 << 20  # suffixes of one anchor that are dealt by context
PIECE_BYTES = 4 << 20
BUCKETS_PER_BLOCK = 8
NONE = np.zeros(0, np.uint64)


def packed_arrays(*arrays: np.ndarray) -> bytes:
    """Whole numbers as differences, compressed; sorted values shrink to about a byte each."""
    flat = np.concatenate([np.diff(a.astype(np.int64), prepend=0) for a in arrays])
    shuffled = np.ascontiguousarray(flat.view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(1).compress(shuffled.tobytes())


def unpacked_arrays(data: bytes, count: int) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(flat.T).view(np.int64).reshape(count, -1)
    return np.cumsum(values, axis=1)


def _contexts(data: np.ndarray, grams: np.ndarray, where: np.ndarray) -> np.ndarray:
    """Hash of the bytes from each suffix's anchor on, or up to it if the anchor lies in the second half."""
    near = np.lib.stride_tricks.sliding_window_view(grams, LENGTH - GRAM + 1)
    ahead = np.concatenate([near[part].argmin(axis=1) for part in np.array_split(where, len(where) // 50_000 + 1)])
    begin = where + np.where(ahead <= LENGTH - CONTEXT, ahead, ahead + GRAM - CONTEXT)
    return range_hashes(data, begin, begin + CONTEXT)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, heavy: np.ndarray = NONE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with one anchor: row, first byte, number of suffixes, anchor.

    Suffixes with one of the `heavy` anchors (sorted) are anchored by its context instead.
    """
    lengths = np.maximum(0, np.diff(offsets) - (LENGTH - 1))
    where = spans(offsets[:-1], lengths)
    if not len(where):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams |= data[k:k + len(grams)].astype(np.uint64) << np.uint64(8 * k)
    grams = mixed(grams)
    least, reach, wanted = grams, 1, LENGTH - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = least[where]
    row = np.repeat(np.arange(len(lengths)), lengths)
    apart = np.concatenate(([True], (where[1:] != where[:-1] + 1) | (row[1:] != row[:-1])))
    begins = lambda: np.flatnonzero(apart | np.concatenate(([True], anchors[1:] != anchors[:-1])))
    at = begins()
    if len(heavy):
        crowded = heavy[np.minimum(np.searchsorted(heavy, anchors[at]), len(heavy) - 1)] == anchors[at]
        if crowded.any():
            split = spans(at[crowded], np.diff(np.append(at, len(where)))[crowded])
            anchors[split] = _contexts(data, grams, where[split])
            at = begins()
    return row[at], where[at], np.diff(np.append(at, len(where))), anchors[at]


def _runs_and_prints(data: np.ndarray, offsets: np.ndarray, heavy: np.ndarray) -> list[np.ndarray]:
    """All anchored runs of many texts with a hash of each run's text, found a few texts at a time."""
    found, at = [], 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + (1 << 19), "right")) - 1)
        part = data[offsets[at]:offsets[to]]
        row, start, count, anchors = anchored_runs(part, offsets[at:to + 1] - offsets[at], heavy)
        prints = range_hashes(part, start, start + count + LENGTH - 1)
        found.append((row + at, start + offsets[at], count, anchors, prints))
        at = to
    return [np.concatenate(x) for x in zip(*found)]


def heavy_anchors(texts: DataFrame, suffixes: int, most: int = HEAVY) -> np.ndarray:
    """Sorted anchors that hold `most` of about this many suffixes or more, and some with nearly as many."""

    def weigh(batches):
        """Anchors that hold at least a quarter of their limit's share of some texts, with their suffixes."""
        for _, data, offsets in pieces(batches, size=PIECE_BYTES):
            _, _, count, anchors, _ = _runs_and_prints(data, offsets, NONE)
            names, number = np.unique(anchors, return_inverse=True)
            weights = np.bincount(number, count, len(names)).astype(np.int64)
            many = weights * (4 * suffixes / most) >= len(data)
            yield pa.RecordBatch.from_arrays([pa.array(names[many].view(np.int64)), pa.array(weights[many])], ["anchor", "weight"])

    if suffixes <= most:
        return NONE
    found = texts.mapInArrow(weigh, "anchor long, weight long").groupBy("anchor").agg(F.sum("weight").alias("weight"))
    rows = found.where(F.col("weight") >= 0.75 * most).select("anchor").collect()
    return np.sort(np.array([r["anchor"] for r in rows], np.int64).view(np.uint64))


def _deal(buckets: int, heavy: np.ndarray):
    def deal(batches):
        """Send each run to its anchor's bucket.

        A run equal to one of an earlier document needs no comparison. It goes without text, to any bucket.
        """
        for batch, data, offsets in pieces(batches, size=PIECE_BYTES):
            row, start, count, anchors, prints = _runs_and_prints(data, offsets, heavy)
            if not len(row):
                continue
            docs, blocks = batch.column("doc_id").to_numpy()[row], batch.column("block").to_numpy()[row]
            bucket = (mixed(anchors, 1) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((start, docs))
            _, first, number = np.unique(prints[order], return_index=True, return_inverse=True)
            repeats = np.empty(len(order), bool)
            repeats[order] = docs[order] > docs[order][first[number]]
            bucket = np.where(repeats, blocks % buckets, bucket)
            order = np.lexsort((start, docs, bucket))
            repeats = repeats[order]
            row, start, count, docs, blocks, bucket = (x[order] for x in (row, start, count, docs, blocks, bucket))
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            signed = np.where(repeats, -count, count)
            used, runs, texts = np.flatnonzero(np.diff(edges)), [], []
            for b in used:
                own = slice(edges[b], edges[b + 1])
                runs.append(packed_arrays(docs[own], blocks[own], (start - offsets[row])[own], signed[own]))
                sent = ~repeats[own]
                text = data[spans(start[own][sent], count[own][sent] + LENGTH - 1)]
                texts.append(zstandard.ZstdCompressor(3).compress(text.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(runs, pa.binary()), pa.array(texts, pa.binary())], ["bucket", "runs", "texts"])

    return deal


def _suffix_hashes(text: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of the first `LENGTH` bytes of each suffix of runs that lie one after another."""
    ends = np.cumsum(counts + LENGTH - 1)
    out, at, begin = [], 0, 0
    while at < len(counts):
        to = max(at + 1, int(np.searchsorted(ends, begin + (1 << 20), "right")))
        own = counts[at:to]
        starts = spans(ends[at:to] - own - (LENGTH - 1) - begin, own)
        out.append(range_hashes(text[begin:ends[to - 1]], starts, starts + LENGTH))
        at, begin = to, int(ends[to - 1])
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _sort_bucket(table: pa.Table) -> pa.Table:
    """Sort a bucket's suffixes and return, by block, the byte ranges that an earlier document holds."""
    unzip = zstandard.ZstdDecompressor()
    doc, block, start, count = np.concatenate([unpacked_arrays(x.as_py(), 4) for x in table.column("runs")], axis=1)
    text = np.frombuffer(b"".join(unzip.decompress(x.as_py()) for x in table.column("texts")), np.uint8)
    sent = np.flatnonzero(count > 0)
    counts = count[sent]
    hashes = _suffix_hashes(text, counts)
    ends = np.cumsum(counts)
    owner = lambda suffix: np.searchsorted(ends, suffix, "right")
    order = np.argsort(hashes)
    hashes = hashes[order]
    twin = hashes[1:] == hashes[:-1]
    del hashes, text
    # Most suffixes stand alone; only groups of equal ones are looked at further.
    edges = np.flatnonzero(np.concatenate(([True], ~twin))) if len(order) else order
    sizes = np.diff(np.append(edges, len(order)))
    edges, sizes = edges[sizes > 1], sizes[sizes > 1]
    held = np.zeros(len(order), bool)
    if len(edges):
        order = order[spans(edges, sizes)]
        docs = doc[sent][owner(order)]
        earliest = np.repeat(np.minimum.reduceat(docs, np.cumsum(sizes) - sizes), sizes)
        held[order] = earliest < docs
    at = np.flatnonzero(held)
    run = owner(at)
    begins = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1] + 1) | (run[1:] != run[:-1])))) if len(at) else at
    head, length = at[begins], np.diff(np.append(begins, len(at)))
    first = ends - counts
    run = run[begins]
    whole = np.flatnonzero(count < 0)
    doc_out = np.concatenate([doc[sent][run], doc[whole]])
    block_out = np.concatenate([block[sent][run], block[whole]])
    from_out = np.concatenate([start[sent][run] + head - first[run], start[whole]])
    to_out = from_out + np.concatenate([length, -count[whole]]) + LENGTH - 1
    order = np.lexsort((from_out, doc_out, block_out))
    names, edges = np.unique(block_out[order], return_index=True)
    parts = [packed_arrays(doc_out[o], from_out[o], to_out[o]) for o in np.split(order, edges[1:])] if len(order) else []
    return pa.table([pa.array(names, pa.int32()), pa.array(parts, pa.binary())], ["block", "ranges"])


def _cut(table: pa.Table, found: pa.Table) -> pa.Table:
    """Remove the ranges found in any bucket from a block's texts."""
    ranges = [unpacked_arrays(x.as_py(), 3) for x in found.column("ranges")]
    doc, begin, end = np.concatenate(ranges, axis=1) if ranges else np.zeros((3, 0), np.int64)
    order = np.argsort(doc, kind="stable")
    doc, begin, end = doc[order], begin[order], end[order]
    out = []
    for batch, data, offsets in pieces(unpacked(table).to_batches()):
        ids = batch.column("doc_id").to_numpy()
        low, high = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
        own, shift = spans(low, high - low), np.repeat(offsets[:-1], high - low)
        change = np.bincount(begin[own] + shift, minlength=len(data) + 1) - np.bincount(end[own] + shift, minlength=len(data) + 1)
        gone = np.cumsum(change)[:len(data)] > 0
        heads = gone.copy()
        heads[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        heads[starts] = gone[starts]
        total = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])
        kept = np.concatenate(([0], np.cumsum(~gone)))[offsets].astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
        out.append(pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), left, pa.array(np.diff(offsets)), pa.array(total(gone)), pa.array(total(heads))],
            ["doc_id", "left", "n_bytes", "n_removed", "n_spans"]))
    return pa.Table.from_batches(out)


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) the bytes `left`, and the numbers of bytes and runs removed.

    A byte goes when it lies in a string of `LENGTH` bytes that also starts in a document with
    a smaller id. Strings are judged on the input and never cross documents. What is left may
    cut characters, so it stays binary. Null texts count as empty. Ids are whole numbers; rows
    that share an id don't count as earlier than each other. Extra columns are ignored; an
    empty table gives an empty result.
    """
    texts, blocks = blocked(docs)
    buckets = blocks * BUCKETS_PER_BLOCK
    heavy = heavy_anchors(texts, blocks * BLOCK_BYTES) if blocks > 1 else NONE
    ranges = texts.mapInArrow(_deal(buckets, heavy), "bucket int, runs binary, texts binary").groupBy("bucket").applyInArrow(_sort_bucket, "block int, ranges binary")
    return packed(texts).groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        _cut, "doc_id long, left binary, n_bytes long, n_removed long, n_spans long")
