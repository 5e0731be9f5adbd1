"""Text helpers: white space, decimal formatting, Unicode normalisation, tokens."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Java regex flag (?U) makes \s match every Unicode white-space character.
_EDGE_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"
# Tokens: maximal runs of Unicode letters, combining marks or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def strip_ws(text: Column) -> Column:
    """Remove surrounding (Unicode) white space."""
    return F.regexp_replace(text, _EDGE_WS, "")


def strip_to_null(text: Column) -> Column:
    """Remove surrounding white space; an empty result becomes NULL."""
    return F.nullif(strip_ws(text), F.lit(""))


def collapse_ws(text: Column) -> Column:
    """Strip, then replace every internal run of white space with one space."""
    return F.regexp_replace(strip_ws(text), _WS_RUN, " ")


def one_decimal(x: Column) -> Column:
    """A double as text with exactly one digit after the point.

    Starts from the value's shortest decimal form and rounds halves away from
    zero (22.25 gives '22.3'), which binary rounding of the double would not do.
    """
    dec = x.cast("string").try_cast("decimal(38,17)")
    return F.round(dec, 1).cast("decimal(38,1)").cast("string")


def whole_number(x: Column) -> Column:
    """A number rounded half away from zero to a whole number, as text."""
    dec = x.cast("string").try_cast("decimal(38,17)")
    return F.round(dec, 0).cast("decimal(38,0)").cast("string")


@pandas_udf(StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Arrow-batched; Spark has no built-in for it)."""
    return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def tokens(text: Column) -> Column:
    """Lower-cased NFC tokens of `text`; NULL text gives an empty array."""
    t = F.lower(nfc(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))
