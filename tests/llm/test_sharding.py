import zlib
from collections import defaultdict

import pytest

from skyledger.llm.sharding import shard_plan, sharded_documents

from .helpers import documents, prose


def test_shards_are_even_and_slots_gapless(spark):
    texts = [prose(i, 20 + i % 60) for i in range(900)] + ["the same text, many times over"] * 600 + [None, ""]
    rows = shard_plan(spark, documents(spark, texts, extra=True), 6).collect()
    assert len(rows) == len(texts)
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(6))
    mean = sum(size.values()) / 6
    assert all(v == pytest.approx(mean, rel=0.02) for v in size.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


@pytest.mark.parametrize("texts,shards", [
    ([f"text {i % 200} " + prose(i % 200, 30) for i in range(800)], 24),
    ([prose(i % 60, 5 + i % 60) for i in range(900)] + [None, ""] * 40, 24),
    ([str(i % 7) * 50 for i in range(70)], 5),
])
def test_equal_texts_share_a_shard(spark, texts, shards):
    """Also where groups weigh almost a shard; null and empty texts are equal."""
    home, size = defaultdict(set), defaultdict(int)
    for r in shard_plan(spark, documents(spark, texts), shards).collect():
        home[texts[r.doc_id] or ""].add(r.shard)
        size[r.shard] += r.size
    assert all(len(s) == 1 for s in home.values())
    heaviest = max(sum(len((t or "").encode()) + 8 for t in texts if (t or "") == text) for text in home)
    assert max(size.values()) <= sum(size.values()) / shards + heaviest


def test_only_a_text_heavier_than_a_shard_is_divided(spark):
    texts = ["the very same text"] * 500 + [prose(i % 50, 12) for i in range(200)]
    home, size = defaultdict(set), defaultdict(int)
    for r in shard_plan(spark, documents(spark, texts), 10).collect():
        home[texts[r.doc_id]].add(r.shard)
        size[r.shard] += r.size
    assert [t for t, s in home.items() if len(s) > 1] == [texts[0]]
    assert max(size.values()) < 1.2 * sum(size.values()) / 10


def test_documents_keep_their_columns(spark):
    docs = documents(spark, [prose(i, 10) for i in range(50)])
    out = sharded_documents(spark, docs, 3)
    assert out.columns == docs.columns + ["shard"]
    assert out.drop("shard").exceptAll(docs).count() == 0 and out.count() == 50


def test_empty_and_single(spark):
    assert shard_plan(spark, documents(spark, ["x"]).limit(0)).count() == 0
    assert shard_plan(spark, documents(spark, ["x"])).count() == 1
