import re
from collections import Counter

from skyledger.llm.quality_rules import quality_report

from .helpers import by_id, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_plain_python(spark):
    base = prose(1, 300)
    texts = [
        None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "x " * 400, base, base + " " + base[:200],
        "same line here\nsame line here\n\n \nsame line here", "é ü \x1c ß # <b>|", prose(2, 20000), "w w w w w w", "\x85   a",
    ]
    got = by_id(quality_report(documents(spark, texts, extra=True)))
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), repr((text or "")[:40])
        n, repeated = r.n_words, r.n_repeat_words
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (r.kept and r.base_failed)


def test_rules_agree_with_quality_labels(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_report(docs).join(labels, "doc_id").where("quality is not null and n_words >= 10").collect()
    clean = [r.kept for r in rows if r.quality == 1]
    junk = [r.kept for r in rows if r.quality == 0]
    assert sum(clean) / len(clean) > 0.95
    assert sum(junk) / len(junk) < 0.1


def test_one_projection(spark):
    plan = quality_report(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
