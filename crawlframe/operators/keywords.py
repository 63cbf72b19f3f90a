"""Which of many keywords a text contains, found in one pass over the text.

Thousands of saved searches ask for the same pages. Testing each keyword on its own costs texts times searches; an
Aho-Corasick automaton of all keywords reads every text once, and an equi-join on the keywords it meets leads to the
searches. The time for a text then follows its length and its matches, not the number of searches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Up to this many keywords are tested one by one, which needs no Python worker.
FEW_KEYWORDS = 4
# An automaton of more keywords would not fit beside a task; such questions are joined one by one as well.
MOST_KEYWORDS = 500_000


@lru_cache(maxsize=1)
def _automaton(keywords: tuple[str, ...]) -> ahocorasick.Automaton:
    """Built once by each Python worker, not for each batch of texts."""
    automaton = ahocorasick.Automaton()
    for word in keywords:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def keyword_finder(keywords: tuple[str, ...]) -> Callable[[Column], Column]:
    """A function from an array of texts to the distinct ``keywords`` that any of them contains; null texts hold none."""

    @F.arrow_udf(ArrayType(StringType()))
    def found(texts: pa.Array) -> pa.Array:
        automaton = _automaton(keywords)
        hits = [sorted({word for text in row or () if text for _, word in automaton.iter(text)}) for row in texts.to_pylist()]
        return pa.array(hits, pa.list_(pa.string()))

    return found


def join_by_keyword(rows: DataFrame, texts: Column, questions: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined to ``questions`` on ``on``, without most pairs whose keyword is in none of the row's ``texts``.

    ``questions`` has a column keyword; a null or empty one is joined to every row. No pair whose keyword occurs is
    missing, but some others may be there, so callers still apply their own keyword test.
    """
    asked = questions.select("keyword").where(F.col("keyword") != "").distinct().limit(MOST_KEYWORDS + 1).collect()
    if not FEW_KEYWORDS < len(asked) <= MOST_KEYWORDS:
        return rows.join(questions, on)
    found = keyword_finder(tuple(sorted(row["keyword"] for row in asked)))(texts)
    met = rows.withColumn("_keyword", F.explode(F.concat(found, F.array(F.lit("")))))
    keyed = questions.withColumn("_keyword", F.coalesce("keyword", F.lit("")))
    return met.join(keyed, [*on, "_keyword"]).drop("_keyword")
