import hashlib

import pytest
from pyspark.sql import functions as F

from skyledger.llm import merkle
from tests.llm.helpers import documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    fields = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(digests):
    """Root and each digest's proof, as (left, right) by level, by the plain definition."""
    proofs, at, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run, inside = place // 3 * 3, place % 3
            siblings = nodes[run:run + 3]
            proofs[i].append(("".join(siblings[:inside]), "".join(siblings[inside + 1:])))
            at[i] = place // 3
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    by_source = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        by_source.setdefault(r["source"], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r, r["text"]) for r in by_source[s]]) for s in names}
    root, tops = tree([trees[s][0] for s in names])
    out = {}
    for s, top in zip(names, tops):
        for r, proof in zip(by_source[s], trees[s][1]):
            folded = leaf(r, r["copy"])
            for left, right in proof + top:
                folded = sha(left + folded + right)
            digests = sha("".join(left + right for left, right in proof + top))
            out[r["doc_id"]] = (leaf(r, r["text"]), trees[s][0], root, digests, folded, folded == root)
    return out


def checked(spark, docs):
    found = merkle.check_copies(spark, docs, "copy").collect()
    return {r["doc_id"]: tuple(r[1:]) for r in found}


@pytest.mark.parametrize("count", [1, 10, 85])
def test_manifest_equals_the_plain_definition(spark, count):
    texts = [None if i % 7 == 5 else "" if i % 7 == 6 else f"línea {i}\nsecond\n" for i in range(count)]
    sources = [None if i % 5 == 0 else "" if i % 11 == 1 else ["ä", "b", "B"][i % 3] for i in range(count)]
    docs = documents(spark, texts, sources, extra=True)
    docs = docs.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    assert checked(spark, docs) == expected([r.asDict() for r in docs.collect()])


def test_sources_larger_than_a_block(spark, monkeypatch):
    """With blocks of nine nodes, 200 documents of one source need three tiers."""
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    docs = documents(spark, [f"text {i}" for i in range(230)], ["big"] * 200 + [f"s{i}" for i in range(30)])
    docs = docs.withColumn("copy", F.col("text"))
    found = checked(spark, docs)
    assert found == expected([r.asDict() for r in docs.collect()])
    assert all(row[-1] for row in found.values())


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, ["a", "b", "c"]).withColumn("doc_id", F.lit(7).cast("long"))
    rows = merkle.manifest(spark, docs.union(docs)).collect()
    assert len(rows) == 6 and len({r["leaf"] for r in rows}) == 3 and len({r["root"] for r in rows}) == 1
    assert merkle.manifest(spark, docs.limit(0)).collect() == []
