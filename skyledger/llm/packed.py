"""Whole Arrow columns of text as numpy arrays: bytes, words and word runs without Python loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes of text worked on at once; a longer text is a piece of its own

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values; another seed gives an unrelated order."""
    x = (x ^ np.uint64(seed * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(29))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd constant and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            series = np.full(n, base)
            series[0] = 1
            _powers[name] = np.cumprod(series)
    return _powers["up"][:n], _powers["down"][:n]


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a binary column without nulls and the offset of each row, with the end last."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches, text: str = "text", size: int = PIECE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with about `size` bytes of text, each with its bytes and offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = column_bytes(batch.column(text))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
            yield batch.slice(start, end - start), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
            start = end


def word_places(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the number of each row's first word, with the end last.

    `space` tells which bytes separate words; words never cross rows.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~space[data]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (np.concatenate(([True], ~solid[:-1])) | first[:-1]))
    ends = np.flatnonzero(solid & (np.concatenate((~solid[1:], [True])) | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of `values`, equal for equal contents wherever they lie."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: np.ndarray = LOWER, space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word after `fold` has mapped its bytes, and each row's first word, with the end last."""
    starts, ends, rows = word_places(data, offsets, space)
    return range_hashes(fold[data], starts, ends), rows


def word_runs(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `length` words that lie in one row, and the row of each."""
    n = max(0, len(words) - length + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(length):
        runs = runs * _ODD + words[k:k + n]
    row_of = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    inside = row_of[:n] == row_of[length - 1:length - 1 + n]
    return mixed(runs[inside]), row_of[:n][inside]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all elements of many ranges, one range after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(total) + shift
