"""String expressions with the white-space and digit classes of Python's ``str``.

Java regular expressions need ``(?U)`` for Unicode ``\\d`` and ``\\s``; Python's
white space additionally counts the separators U+001C..U+001F, so the class
adds them explicitly.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# One white-space character as Python's str.isspace() defines it.
WS = r"[\s\x{1c}-\x{1f}]"


def strip(col: Column) -> Column:
    """``str.strip()``: remove leading and trailing white space."""
    return F.regexp_replace(col, rf"(?U)^{WS}+|{WS}+$", "")


def remove_whitespace(col: Column) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(col, rf"(?U){WS}+", "")


@F.arrow_udf(StringType())
def _composed_udf(texts: pa.Array) -> pa.Array:
    return pa.array([t and unicodedata.normalize("NFC", t) for t in texts.to_pylist()], pa.string())


def composed(col: Column) -> Column:
    """Unicode form NFC: a letter and its accent are one character wherever there is one for both."""
    return _composed_udf(col)


def count_occurrences(col: Column, literal: str) -> Column:
    """Number of non-overlapping occurrences of ``literal`` in ``col``."""
    return F.floor(
        (F.length(col) - F.length(F.replace(col, F.lit(literal), F.lit("")))) / F.lit(len(literal))
    ).cast("int")


def nullif_empty(col: Column) -> Column:
    return F.when(col != "", col)
