import hashlib
import random

import numpy as np

from skyledger.llm.jaccard_join import SMALL, _search, _walk, one_of_each, similar_documents
from skyledger.llm.sentence_spans import remove_repeated_spans
from skyledger.llm.substring_dedup import LENGTH, anchored_runs, heavy_anchors, remove_repeated_strings

from .helpers import by_id, documents, prose

SHARED = prose(99, 60)
TEXTS = [
    prose(1, 200), None, "", prose(2, 80) + " " + SHARED + " " + prose(3, 40), SHARED, prose(1, 200), "ab " * 300, "ab " * 200,
    prose(4, 30) + "\n" + SHARED + "\n" + prose(5, 30), "é" * 60, "x" + "é" * 60, prose(6, 4000), prose(1, 199) + " other.", "short", "short",
]


def without_repeats(texts, length=50):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[i:i + length] for i in range(len(data) - length + 1)]
        gone = {i + k for i, w in enumerate(own) if w in seen for k in range(length)}
        seen.update(own)
        runs = sum(i - 1 not in gone for i in gone)
        out.append((len(data), len(gone), runs, hashlib.sha256(bytes(b for i, b in enumerate(data) if i not in gone)).hexdigest()))
    return out


def test_repeated_strings_match_brute_force(spark):
    got = by_id(remove_repeated_strings(documents(spark, TEXTS, extra=True)))
    for i, want in enumerate(without_repeats(TEXTS)):
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.left).hexdigest()) == want, i


def test_frequent_phrases_fill_no_bucket(spark):
    # Made-up texts in which one phrase comes again and again between words that never repeat.
    draw = random.Random(5)
    texts = [" ".join(f"{draw.randrange(10**12):012} and so on and on" for _ in range(200)) for _ in range(20)]
    data, offsets = np.frombuffer("".join(texts).encode(), np.uint8), np.cumsum([0] + [len(t) for t in texts])

    def largest(heavy):
        _, _, count, anchors = anchored_runs(data, offsets, heavy)
        assert count.sum() == sum(len(t) - LENGTH + 1 for t in texts)
        return np.bincount(np.unique(anchors, return_inverse=True)[1], count).max()

    most = len(data) // 50
    binary = documents(spark, texts).selectExpr("doc_id", "cast(text as binary) as text")
    heavy = heavy_anchors(binary, len(data), most)
    assert largest(heavy[:0]) > 2 * most and largest(heavy) < most


def test_equal_strings_share_their_context():
    # The same made-up passage within different texts: equal strings must meet, whatever stands around them.
    passage = ("the end of the " * 20 + prose(8, 100)).encode()
    found = []
    for before, after in ((b"", b"x"), (b"of the end " * 3, b" the end"), (prose(9, 20).encode(), b"")):
        data = np.frombuffer(before + passage + after, np.uint8)
        every = np.unique(anchored_runs(data, np.array([0, len(data)]))[3])
        _, start, count, anchors = anchored_runs(data, np.array([0, len(data)]), every)
        assert list(start) == list(np.cumsum(count) - count)
        found.append(np.repeat(anchors, count)[len(before):len(before) + len(passage) - LENGTH + 1])
    # Only grams that anchor in every text are heavy in all three, and those of the passage do.
    assert (found[0] == found[1]).all() and (found[0] == found[2]).all()


def test_repeated_passages_go_once(spark):
    got = by_id(remove_repeated_spans(documents(spark, TEXTS, extra=True)))
    assert got[0].n_removed == 0 and got[3].n_removed == 0 and got[11].n_removed == 0
    assert got[5].text == "" and got[14].text == "" and got[13].text == "short"
    assert 0.5 * len(SHARED) < got[8].n_removed <= len(SHARED) + 1


def test_passages_go_whatever_their_sentences(spark):
    # Made-up texts: each passage stands in mid-sentence in two texts that share nothing else.
    words = lambda seed, n: prose(seed, n).replace(".", "").split()
    passages = []
    for sentences in (1, 2, 3):
        for seed in range(4):
            passage = words(200 + 10 * sentences + seed, 60)
            for k in range(1, sentences):
                passage[k * 60 // sentences - 1] += "."
            passages.append(" ".join(passage))
    around = lambda i, passage: " ".join(words(300 + i, 30)) + f" {passage} " + " ".join(words(400 + i, 30))
    got = by_id(remove_repeated_spans(documents(spark, [around(i, p) for i, p in enumerate(passages + passages)])))
    for i, passage in enumerate(passages):
        assert got[i].n_removed == 0
        copy = got[i + len(passages)]
        assert 0.7 * len(passage) < copy.n_removed <= len(passage) + 1, i
        assert copy.text.startswith(" ".join(words(300 + i + len(passages), 30))) and copy.text.endswith(" ".join(words(400 + i + len(passages), 30)))
        assert copy.n_sentences == passage.count(".") + 1


def test_similar_documents_match_brute_force(spark):
    texts = TEXTS + [prose(7, 150 + k) for k in range(12)]
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in ((t or "").lower().split() for t in texts)]
    first = [min(j for j, u in enumerate(texts) if (u or "") == (t or "")) for t in texts]
    links = {(a, b) for a in set(first) for b in set(first) if a != b and runs[a] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])}
    label = {a: a for a in first}
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    docs = documents(spark, texts, extra=True)
    got = by_id(similar_documents(spark, docs))
    for i, a in enumerate(first):
        assert (got[i].class_id, got[i].n_links) == (label[a], sum(x == a for x, _ in links)), i
    kept = one_of_each(spark, docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label.values())


def test_large_groups_of_near_copies_match_brute_force(spark):
    # Made-up texts: more near copies of one text than a bucket may hold, and as many that share half of it.
    draw, base = random.Random(3), prose(1, 200).split()
    texts = []
    for i in range(SMALL + 50):
        copy = list(base)
        for _ in range(draw.randrange(1, 10)):
            copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
        texts += [" ".join(copy), " ".join(base[:100]) + " " + prose(1000 + i, 100)]
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    links = [0] * len(texts)
    for i, a in enumerate(runs):
        for j, b in enumerate(runs[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
    assert max(links) > 50
    got = by_id(similar_documents(spark, documents(spark, texts)))
    assert [got[i].n_links for i in range(len(texts))] == links


def test_buckets_of_near_copies_are_split_no_further(spark):
    # Made-up texts: near copies of one text, each with one word of its own, fill a bucket several times over.
    draw, base = random.Random(4), prose(1, 200).split()
    texts = []
    for i in range(3 * SMALL):
        at = draw.randrange(len(base))
        texts.append(" ".join([*base[:at], f"x{i}", *base[at + 1:]]))
    binary = documents(spark, texts).selectExpr("doc_id", "cast(text as binary) as text")
    edges, crowded = _search(spark, binary.mapInArrow(_walk, "doc_id long, tokens array<int>, sketch binary"), range(2))
    assert crowded is None
    label = list(range(len(texts)))
    pairs = [(r.a, r.b) for found in edges for r in found.collect()]
    for _ in range(10):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert set(label) == {0}


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert remove_repeated_strings(empty).count() == remove_repeated_spans(empty).count() == similar_documents(spark, empty).count() == 0
