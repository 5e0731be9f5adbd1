import pytest

from skyledger.llm.mixing import mix_sources, mixed_documents, source_targets

from .helpers import documents, prose


def filled(sizes, weights, epochs):
    """Water-filling by repeated rounds over sources in order."""
    total, targets, open_ = sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    w = [weights[i % len(weights)] for i in range(len(sizes))]
    while open_:
        left = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        share = {i: left * w[i] / sum(w[j] for j in open_) for i in open_}
        over = [i for i in open_ if share[i] > epochs * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = share[i]
            break
        for i in over:
            targets[i] = epochs * sizes[i]
            open_.discard(i)
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1, 2, 3000, 5, 0], [10, 1, 1, 1], [7]])
def test_targets_match_repeated_filling(spark, sizes):
    rows = [(f"s{i:02}", n) for i, n in enumerate(sizes)]
    got = {r.source: r.target for r in source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    for i, want in enumerate(filled(sizes, (1, 2, 3), 3)):
        assert got[f"s{i:02}"] == pytest.approx(want)


def test_words_taken_meet_the_target(spark):
    texts = [prose(i, 5 + i % 90) for i in range(120)] + [None, "", "  "]
    sources = [["b", "a", None, "hot", "hot"][i % 5] for i in range(len(texts))]
    docs = documents(spark, texts, sources, extra=True)
    rows = mix_sources(spark, docs).collect()
    assert len(rows) == len(texts)
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    again = mix_sources(spark, docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark, [prose(i, 40) for i in range(60)], ["a"] * 50 + ["c"] * 10, extra=True)
    out = mixed_documents(spark, docs)
    assert out.columns == docs.columns
    assert out.where("source = 'c'").count() == pytest.approx(30, abs=1)
    assert out.count() == pytest.approx(60, abs=2)


def test_empty_table(spark):
    assert mix_sources(spark, documents(spark, ["x"]).limit(0)).count() == 0
