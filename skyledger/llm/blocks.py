"""Ask the whole corpus about keys, block by block.

Documents are dealt by id into blocks of bounded size. A block sends each of its distinct keys
once, with one value, packed into arrays by bucket of the key. A bucket combines the values
of equal keys from all blocks and sends the results back in the order of the question, so a
block can look at its documents again with the answers at hand. A key that fills the corpus
costs one entry for each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20

SENT = "bucket int, block int, keys binary, amounts binary"
ANSWERED = "block int, bucket int, answers binary, total long, distinct long, top binary"


def blocked(docs: DataFrame, *more, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Rows of (block, doc_id, text as bytes, ...) and the number of blocks; null texts are empty."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    return docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *more,
    ), blocks


def packed(texts: DataFrame) -> DataFrame:
    """The rows of `blocked` packed for the way to their block: (block, docs), compressed together."""

    def pack(batches):
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            names, edges = np.unique(blocks[order], return_index=True)
            docs = []
            for rows in np.split(order, edges[1:]) if len(names) else []:
                out = pa.BufferOutputStream()
                with pa.ipc.new_stream(out, batch.schema, options=options) as stream:
                    stream.write_batch(batch.take(pa.array(rows)))
                docs.append(out.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(docs, pa.binary())], ["block", "docs"])

    return texts.mapInArrow(pack, "block int, docs binary")


def unpacked(table: pa.Table) -> pa.Table:
    """A block's rows, by id. Memory that earlier groups left in Arrow's pool is given back first."""
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in table.column("docs")).sort_by("doc_id")


def by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings keys of one bucket together, and where each bucket starts, with the end last."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def ask(blocks: DataFrame, buckets: int, question: Callable, combine: np.ufunc, top: int = 0) -> DataFrame:
    """Answers for each of the packed blocks: the values of equal keys, combined by `combine`.

    `question` maps a block's Arrow table to distinct keys (unsigned 64-bit) and their values
    (64-bit); it must give the same keys in the same order each time. One row of each bucket
    also tells the sum of the bucket's combined values, how many of them aren't 0, and
    its `top` keys of the greatest values, followed by these values.
    """

    def send(table: pa.Table) -> pa.Table:
        keys, amounts = question(unpacked(table))
        order, edges = by_bucket(keys, buckets)
        keys, amounts = keys[order], amounts[order]
        used = np.flatnonzero(np.diff(edges))
        cut = lambda x: pa.array([x[edges[b]:edges[b + 1]].tobytes() for b in used], pa.binary())
        block = table.column("block")[0].as_py()
        return pa.table([pa.array(used, pa.int32()), pa.array([block] * len(used), pa.int32()), cut(keys), cut(amounts)], ["bucket", "block", "keys", "amounts"])

    def answer(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")])
        amounts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("amounts")])
        order = np.argsort(keys, kind="stable")
        edges = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0)))
        combined = combine.reduceat(amounts[order], edges)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(combined, np.diff(np.append(edges, len(keys))))
        once = lambda x: pa.array([int(x)] + [0] * (table.num_rows - 1), pa.int64())
        names = keys[order][edges]
        most = np.lexsort((names, -combined))[:top] if top else order[:0]
        most = names[most].tobytes() + combined[most].tobytes()
        facts = [once(combined.sum()), once(np.count_nonzero(combined)), pa.array([most] + [b""] * (table.num_rows - 1), pa.binary())]
        ends = np.cumsum([len(x.as_buffer()) // 8 for x in table.column("keys")])
        parts = [x.tobytes() for x in np.split(totals, ends[:-1])]
        return pa.table([table.column("block"), table.column("bucket"), pa.array(parts, pa.binary()), *facts],
                        ["block", "bucket", "answers", "total", "distinct", "top"])

    return blocks.groupBy("block").applyInArrow(send, SENT).groupBy("bucket").applyInArrow(answer, ANSWERED)


def answers_for(keys: np.ndarray, answered: pa.Table, buckets: int) -> np.ndarray:
    """The answers in the order of the block's keys."""
    order, edges = by_bucket(keys, buckets)
    found = np.empty(len(keys), np.int64)
    for bucket, part in zip(answered.column("bucket").to_pylist(), answered.column("answers")):
        found[order[edges[bucket]:edges[bucket + 1]]] = np.frombuffer(part.as_buffer(), np.int64)
    return found
