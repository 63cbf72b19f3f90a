"""Licence notices in documents, found through a positional index of their rarest words.

Every notice has a key phrase that must be there word for word. Its two rarest words in the whole collection are looked
up in each document; where both stand at the distance they have in the phrase, the phrase is verified, and the rest of
the notice around it is compared for the score.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label, key phrase and usual notice of each licence, as words in lower case.
NOTICES = (
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "licensed under the gnu general public license version 3"),
    ("lgpl", "lesser general public license", "licensed under the gnu lesser general public license"),
    ("agpl", "affero general public license", "licensed under the gnu affero general public license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "bsd license", "licensed under the bsd license"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc", "creative commons attribution", "licensed under a creative commons attribution 4 0 international license"),
)
#: The phrases whose places are counted on their own.
BASE_PHRASES = ("mit license", "apache license", "general public license")

_PLACE = "array<struct<start: bigint, label: string, phrase: string, cover: double>>"


def words(text: str = "text") -> Column:
    """The words of a text in lower case: digits, ASCII letters and all characters beyond ASCII; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def document_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of the (short) ``vocabulary`` occurs."""
    found = documents.select(F.explode(F.array_intersect(words(), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}


def _places(label: str, phrase: str, notice: str, frequency: dict[str, int]) -> Column:
    """Where ``phrase`` stands in the column ``words``, for a document whose rare words are in ``rare``."""
    key, whole = phrase.split(), notice.split()
    offset = next(i for i in range(len(whole)) if whole[i : i + len(key)] == key)
    first, second = _rarest(phrase, frequency)

    def starts(word: str) -> Column:
        at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i) == word)
        return F.transform(at, lambda i: i - key.index(word))

    verified = F.filter(
        F.array_intersect(starts(first), starts(second)),
        lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))),
    )

    def cover(start: Column) -> Column:
        equal = (F.when(F.get("words", start + (i - offset)) == word, 1).otherwise(0) for i, word in enumerate(whole))
        return sum(equal, F.lit(0)) / len(whole)

    places = F.transform(verified, lambda s: F.struct(
        s.cast("long").alias("start"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"), cover(s).alias("cover")
    ))
    has_both = F.array_contains("rare", first) & F.array_contains("rare", second)
    return F.when(has_both, places).otherwise(F.array().cast(_PLACE))


def _rarest(phrase: str, frequency: dict[str, int]) -> list[str]:
    """The two words of a phrase that the fewest documents have (those of highest inverse document frequency)."""
    return sorted(dict.fromkeys(phrase.split()), key=lambda w: (frequency.get(w, 0), w))[:2]


def scan_licences(documents: DataFrame, notices: tuple[tuple[str, str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of each document: all places of the notices' key phrases.

    A place has the ``start`` of the phrase (words from 0), its ``label`` and ``phrase``, and ``cover``: the share of the
    usual notice found around it. Each phrase needs two different words or more. A text that is null or has no words has
    no places; repeated rows are scanned alike; other columns are ignored and an empty table gives an empty result.
    """
    vocabulary = sorted({word for _, phrase, _ in notices for word in phrase.split()})
    frequency = document_frequencies(documents, vocabulary)
    sought = sorted({word for _, phrase, _ in notices for word in _rarest(phrase, frequency)})
    split = documents.select("doc_id", words().alias("words"))
    rare = split.withColumn("rare", F.array_intersect("words", F.array(*map(F.lit, sought))))
    places = F.when(F.size("rare") > 1, F.flatten(F.array(*(_places(*n, frequency) for n in notices)))).otherwise(F.array().cast(_PLACE))
    return rare.select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"))


def licence_notices(spark: SparkSession, location: str) -> DataFrame:
    """The licence notices of every whole text of ``documents``: places of the base phrases, labels and a score."""
    found = scan_licences(spark.read.parquet(f"{location}/documents.parquet"))
    base = found.withColumn("base", F.filter("places", lambda p: p.phrase.isin(*BASE_PHRASES)))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")
    return base.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        joined("base").alias("base_labels"), joined("places").alias("labels"),
        F.coalesce(F.array_max("places.cover"), F.lit(0.0)).alias("score"),
    )
