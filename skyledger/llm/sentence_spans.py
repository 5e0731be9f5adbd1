"""Remove repeated passages by spans of consecutive sentences.

Long sentences are cut into parts at points that the words around them decide, so a passage is
cut alike wherever it stands, even if it starts or ends in mid-sentence. A span is a shortest run
of whole parts that holds `WORDS` words; from every part one starts, and with every part one ends.
Together they cover any longer run, so a repeated one goes in full, whatever its number of
sentences. Equal spans are matched over the whole corpus. The first one, by document id
and then by place, stays; the parts of all others are removed. A text too short for a span
is one span as a whole, so short copies go too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.blocks import answers_for, ask, blocked, packed, unpacked
from skyledger.llm.packed import LOWER, pieces, range_hashes, spans, word_places

WORDS = 20
REACH = 2  # words on each side that decide about a cut within a sentence
ENDS = np.zeros(256, bool)
ENDS[[ord(c) for c in ".!?"]] = True


def sentence_starts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a sentence: after an end mark, a line break or in a new row."""
    if not len(starts):
        return starts
    breaks = np.concatenate(([0], np.cumsum(data == 0x0A)))
    begins = np.ones(len(starts), bool)
    begins[1:] = ENDS[data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]])
    begins[rows[:-1][rows[:-1] < len(starts)]] = True
    return np.flatnonzero(begins)


def part_starts(words: np.ndarray, sentences: np.ndarray) -> np.ndarray:
    """Numbers of the words that begin a part: those that begin a sentence, and cuts within sentences.

    A cut lies before a word whose hash is the least among its neighbours up to `REACH` words away,
    the first of equal ones, if all of them belong to its sentence.
    """
    begins = np.zeros(len(words), bool)
    begins[sentences] = True
    number = np.cumsum(begins)
    inner = slice(REACH, len(words) - REACH)
    if len(words) > 2 * REACH:
        least = number[2 * REACH:] == number[:-2 * REACH]
        for k in range(1, REACH + 1):
            least &= words[inner] < words[REACH - k:len(words) - REACH - k]
            least &= words[inner] <= words[REACH + k:len(words) - REACH + k]
        begins[inner] |= least
    return np.flatnonzero(begins)


def piece_spans(data: np.ndarray, offsets: np.ndarray):
    """Spans of a piece: hash, row, first part and end; and each part's start byte, row and whether it begins a sentence."""
    starts, ends, rows = word_places(data, offsets)
    hashes = range_hashes(LOWER[data], starts, ends)
    sentences = sentence_starts(data, starts, ends, rows)
    parts = part_starts(hashes, sentences)
    limits = np.searchsorted(parts, rows)  # first part of each row, with the end last
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(limits))
    words = np.append(parts, len(starts))
    at = np.arange(len(parts))
    onward = np.searchsorted(words, parts + WORDS)
    back = np.searchsorted(words, words[1:] - WORDS, "right") - 1
    fits, fits_back = onward <= limits[row + 1], back >= limits[row]
    short = np.flatnonzero((np.diff(rows) > 0) & (np.diff(rows) < WORDS))
    first = np.concatenate((at[fits], back[fits_back], limits[short]))
    last = np.concatenate((onward[fits], at[fits_back] + 1, limits[short + 1]))
    first, last = np.divmod(np.unique(first * (len(parts) + 1) + last), len(parts) + 1)
    return range_hashes(hashes, words[first], words[last]), row[first], first, last, starts[parts], row, np.isin(parts, sentences)


def _block_spans(table: pa.Table):
    """All spans of a block with their owners, in order of document and place."""
    hashes, owners = [], []
    for batch, data, offsets in pieces(table.to_batches()):
        found = piece_spans(data, offsets)
        hashes.append(found[0])
        owners.append(batch.column("doc_id").to_numpy()[found[1]])
    return np.concatenate(hashes), np.concatenate(owners)


def _firsts(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes, the place of each one's first span, and the number of its hash for each span."""
    order = np.lexsort((np.arange(len(hashes)), owners))
    keys, first, number = np.unique(hashes[order], return_index=True, return_inverse=True)
    numbers = np.empty(len(hashes), np.int64)
    numbers[order] = number
    return keys, order[first], numbers


def _question(table: pa.Table):
    hashes, owners = _block_spans(table)
    keys, first, _ = _firsts(hashes, owners)
    return keys, owners[first].astype(np.int64)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document of (doc_id, text) the text left, with counts of sentences and bytes removed.

    Only sentences that are gone as a whole count as removed.
    Ids are whole numbers. Null texts count as empty and stay so. Rows that share an id are
    separate texts, the earlier row first. Extra columns are ignored; an empty table gives
    an empty result.
    """
    texts, buckets = blocked(docs)
    texts = packed(texts)

    def remove(table: pa.Table, answered: pa.Table) -> pa.Table:
        table = unpacked(table)
        hashes, owners = _block_spans(table)
        keys, first, numbers = _firsts(hashes, owners)
        mine = answers_for(keys, answered, buckets) == owners[first]
        repeated = ~mine[numbers]
        repeated |= np.arange(len(hashes)) != first[numbers]
        out, at = [], 0
        for batch, data, offsets in pieces(table.to_batches()):
            found, _, begin, end, places, row, opens = piece_spans(data, offsets)
            gone = repeated[at:at + len(found)]
            at += len(found)
            change = np.zeros(len(places) + 1, np.int64)
            np.add.at(change, begin[gone], 1)
            np.add.at(change, end[gone], -1)
            covered = np.cumsum(change)[:-1] > 0
            # A part reaches to the next one of its text; space before the first goes with it.
            starts = places.copy()
            heads = np.concatenate(([True], row[1:] != row[:-1])) if len(row) else np.zeros(0, bool)
            starts[heads] = offsets[row[heads]]
            lengths = np.diff(np.append(starts, len(data)))
            tails = np.append(heads[1:], True) if len(row) else heads
            lengths[tails] = offsets[row[tails] + 1] - starts[tails]
            keep = np.ones(len(data), bool)
            keep[spans(starts[covered], lengths[covered])] = False
            left = np.concatenate(([0], np.cumsum(keep)))[offsets]
            text = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[keep])])
            n = len(offsets) - 1
            runs = covered & np.concatenate(([True], ~covered[:-1] | heads[1:])) if len(row) else covered
            opening = np.flatnonzero(opens)
            whole = np.zeros(len(row), bool)
            whole[opening] = np.logical_and.reduceat(covered, opening) if len(opening) else False
            per_row = lambda mask: pa.array(np.bincount(row[mask], minlength=n), pa.int64())
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), text, pa.array(np.diff(offsets), pa.int64()), pa.array(np.diff(offsets) - np.diff(left), pa.int64()),
                 per_row(runs), per_row(opens), per_row(whole)],
                ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "n_sentences", "n_removed_sentences"]))
        schema = ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "n_sentences", "n_removed_sentences"]
        return pa.Table.from_batches(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.binary(), *[pa.int64()] * 5)], schema)

    answered = ask(texts, buckets, _question, np.minimum)
    return texts.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        remove, "doc_id long, text binary, n_bytes long, n_removed long, n_spans long, n_sentences long, n_removed_sentences long",
    ).withColumn("text", F.col("text").cast("string"))

