"""All addresses, numbers and names below are made up for the tests."""

import random
import re

from skyledger.llm import personal_data
from tests.llm.helpers import documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain(text):
    """The patterns as they stand, failing matches dropped."""
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_entities_equal_the_plain_patterns():
    draw = random.Random(5)
    pieces = ["a", "Z9", "@", ".", "-", " ", "+", "1", "255", "256", "0", "(", ")", "é", "x@y.de", "4539 1488 0343 6467",
              "+49 30 123 456", "10.0.0.1", "%", "_", "\n", "00000000000000"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(60))) for _ in range(20_000)]
    for text in texts:
        assert personal_data.find_entities(text) == plain(text), text


def test_long_texts_take_linear_time():
    for piece in ("1", "a", "a.", "@a.b ", "1.", "+1", "1 ", "a@", "+1(("):
        personal_data.find_entities(piece * 300_000)


def contacts(spark, copies=1):
    texts = [f"{prose(i, 30)} write to Orlando at orlando@mail.example soon {prose(100 + i, 30)}" for i in range(6)]
    texts += [f"{prose(200 + i, 2000)} write to us at once {prose(300 + i, 20)} soon" for i in range(20)]
    # The words around this one are as rare, but all its copies are one context.
    texts += [f"{prose(400, 30)} Zelda zelda@mail.example {prose(401, 30)}"] * copies
    return documents(spark, [*texts, None, "", "x" * 10_000], extra=True)


def test_terms_that_reveal_an_entity_are_removed(spark):
    """A name always beside one address goes; common words and words of a mere copied passage stay."""
    docs = contacts(spark, copies=9)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = {r["doc_id"]: r for r in personal_data.find_disclosures(spark, docs).collect()}
    assert len(found) == len(texts)
    for i, row in found.items():
        assert [tuple(s) for s in row["base"]] == plain(texts[i])
        assert {texts[i][s["start"]:s["end"]] for s in row["added"]} == ({"Orlando"} if i < 6 else set())
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark, docs).collect()}
    assert "write to  at <email> soon" in clean[0]
    assert all(clean[i] == texts[i] for i in texts if not found[i]["base"])


def test_terms_are_generalised_when_they_reveal_less(spark):
    texts = [f"{prose(i, 30)} ask Mira mira@mail.example ask {prose(50 + i, 30)}" for i in range(4)]
    texts += [f"{prose(500 + i, 2000)} Mira ask {prose(600 + i, 9)} ask ask ask ask ask" for i in range(8)]
    row = {r["doc_id"]: r["text"] for r in personal_data.sanitise(spark, documents(spark, texts)).collect()}
    assert "ask <name> <email> ask" in row[0] and "Mira" in row[5]


def test_without_documents_and_with_repeated_ids(spark):
    docs = contacts(spark)
    assert personal_data.find_disclosures(spark, docs.limit(0)).collect() == []
    twice = docs.selectExpr("1L as doc_id", "text")
    assert personal_data.find_disclosures(spark, twice).count() == docs.count()
