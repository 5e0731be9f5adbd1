"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a column expression over the whole text, so the rules run inside a single
scan without a shuffle or a user function. `THRESHOLDS` is plain data; adding a rule means
adding a line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import SPACES, word_array

SYMBOLS = r"[#*$%&|<>]+"
RUN = 5  # words in a window of the repetition measure

# Frequent function words of the corpus languages.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux ce dans de des du en est et la le les ou par pas pour que qui se sur un une "
    "auf das dem den der des die ein eine im in ist mit nicht sich und von zu "
    "al como con de del el en es la las lo los no para por que se su un una y"
).split()

# measure, lowest and highest value that a kept text may have (None: no bound)
THRESHOLDS = (
    ("n_words", 10, None),
    ("mean_word_length", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_share", 0.06, None),
    ("duplicate_line_share", None, 0.5),
    ("capital_share", None, 0.3),
)


def _window_keys(hashes: Column, n: Column) -> tuple[Column, Column]:
    """Sorted keys of all windows of `RUN` words, and the number of position bits in a key.

    Each window becomes one long: hash bits above, its position below, so that one sort
    of plain longs puts equal windows side by side. The position takes only the bits that
    the text's length needs.
    """
    bits = F.coalesce(F.ceil(F.log2(n + 1)).cast("int"), F.lit(0))
    follow = lambda i, k: F.get(hashes, i + k)
    keys = F.sort_array(F.transform(
        F.slice(hashes, 1, F.greatest(n - (RUN - 1), F.lit(0))),
        lambda h, i: F.coalesce(
            F.call_function("shiftleft", F.xxhash64(h, *[follow(i, k) for k in range(1, RUN)]), bits).bitwiseOR(i.cast("long")), F.lit(0)),
    ))
    return keys, bits


def measures(text: Column) -> list[tuple[str, Column]]:
    """The measures in the order they build on each other: each may use the names before it."""
    lines = F.filter(F.split(F.col("body"), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    keys, bits = _window_keys(F.col("hashes"), F.col("n"))
    top = lambda k: F.call_function("shiftrightunsigned", k, F.col("bits"))
    twin = lambda k, i: (top(k) == top(F.get(F.col("keys"), i - 1))) | (top(k) == top(F.get(F.col("keys"), i + 1)))
    places = F.sort_array(F.transform(
        F.filter(F.col("keys"), lambda k, i: F.coalesce(twin(k, i), F.lit(False))),
        lambda k: F.coalesce(k - F.call_function("shiftleft", top(k), F.col("bits")), F.lit(0)),
    ))
    covered = F.transform(F.col("places"), lambda p, i: F.least(F.lit(RUN), F.coalesce(F.get(F.col("places"), i + 1) - p, F.lit(RUN))))
    ratio = lambda x, of: F.coalesce(F.try_divide(x, of), F.lit(0.0))
    return [
        ("body", F.coalesce(text, F.lit(""))),
        ("tokens", word_array(F.col("body"))),
        ("n", F.size("tokens")),
        ("hashes", F.transform(F.col("tokens"), lambda w: F.xxhash64(w))),
        ("bits", bits),
        ("keys", keys),
        ("places", places),
        ("lines", lines),
        ("n_words", F.col("n").cast("long")),
        ("word_chars", F.length(F.regexp_replace("body", SPACES, "")).cast("long")),
        ("n_symbols", (F.length("body") - F.length(F.regexp_replace("body", SYMBOLS, ""))).cast("long")),
        ("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")),
        ("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)),
        ("mean_word_length", ratio(F.col("word_chars"), F.col("n"))),
        ("symbols_per_word", ratio(F.col("n_symbols"), F.col("n"))),
        ("stop_word_share", ratio(F.size(F.filter("tokens", lambda w: F.lower(w).isin(STOP_WORDS))), F.col("n"))),
        ("duplicate_line_share", ratio(F.col("n_dup_lines"), F.size("lines"))),
        ("capital_share", ratio(F.length("body") - F.length(F.regexp_replace("body", r"\p{Lu}+", "")), F.col("word_chars"))),
    ]


def verdict(thresholds=THRESHOLDS) -> Column:
    """True where every measure keeps within its bounds."""
    bounds = []
    for name, low, high in thresholds:
        if low is not None:
            bounds.append(F.col(name) >= low)
        if high is not None:
            bounds.append(F.col(name) <= high)
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def quality_report(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Per document of (doc_id, text) its counts, the base verdict and the rules' verdict.

    Null and empty texts have no words and fail. Repeated ids are judged row by row, extra
    columns are ignored, and an empty table gives an empty report.
    """
    measured = docs.select("doc_id", "text")
    for name, value in measures(F.col("text")):
        measured = measured.withColumn(name, value)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(thresholds)).alias("kept"),
    )
