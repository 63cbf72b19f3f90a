"""E-mail addresses, IP addresses, card and phone numbers in texts, also where their writer disguised them.

Disguises are undone first: look-alike characters, numbers spelled in words, "at" and "dot" for their signs. Each rewritten
character remembers which characters of the source it stands for, so that what is found in the plain form is reported by
its place in the source. What the source shows undisguised is always reported as it stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order of reports.
KINDS = ("email", "ip", "card", "phone")

# A match can't start inside a number, since it would have started before it. Saying so keeps long numbers linear, and
# saying it after the first digit lets the search skip all other characters.
_FIRST_DIGIT = r"[0-9](?<![0-9]{2})"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(_FIRST_DIGIT + r"[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(_FIRST_DIGIT + r"(?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Letters of other scripts that look like the Latin ones below them.
_LOOK_ALIKE = dict(zip(
    "аеорсухіјѕԁһԛԝѵАВЕКМНОРСТУХІЈЅοανικρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwvABEKMHOPCTYXIJSoavikptuABEZHIKMNOPTYX",
))
#: Signs that look like others, and signs without width, which hide inside words.
_SIGNS = {"﹫": "@", "․": ".", "﹒": ".", "。": ".", "｡": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", " ": " ", " ": " ", " ": " ", " ": " "}
_HIDDEN = "­​‌‍⁠﻿"
#: 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(i) for words in _DIGIT_WORDS for i, word in enumerate(words.split())}
_AT, _DOT = "at|arobase|arroba|klammeraffe", "dot|punkt|point|punto"

#: What a spelled domain must end with. Endings that are common words, such as "in" and "at", are left out.
_ENDING = "com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|ch|nl|pl|ru|cn|jp|ca|au|example|test"

_WIDE = re.compile(r"[^\x00-\x7FÀ-ɏ]")
# The following ones are for lower-case text.
_BRACKETED = re.compile(rf" *[\[({{<] *(?:({_AT}|@)|{_DOT}|\.) *[\])}}>] *")
_LABEL = r"[a-z0-9-]+"
_DOMAIN_WORDS = rf"{_LABEL}(?: (?:{_DOT}) {_LABEL})* (?:{_DOT}) (?:{_ENDING})\b"
_ADDRESS = re.compile(rf" (?:{_AT}) {_DOMAIN_WORDS}")
_HALF_ADDRESS = re.compile(rf"@{_DOMAIN_WORDS}")
_NAME = re.compile(rf" (?:{_DOT}) [a-z0-9_%+-]+(?: (?:{_DOT}) [a-z0-9_%+-]+)*@")
_ADDRESS_SIGN = re.compile(rf" (?:({_AT})|{_DOT}) ")
_WORD = "|".join(sorted(_DIGIT_OF, key=len, reverse=True))
_NUMBER = re.compile(rf"\b(?:plus )?(?:{_WORD})(?:(?:[ ,-]{{1,2}}| (?:{_DOT}) )(?:{_WORD}))+\b")
_NUMBER_PART = re.compile(rf"(plus )|({_WORD})|( (?:{_DOT}) )|[ ,-]+")
_DOTTED = re.compile(rf"{_FIRST_DIGIT}[0-9]*(?: (?:{_DOT}) [0-9]+){{3}}")


def _plain_character(found: re.Match) -> str:
    c = found[0]
    if c in _HIDDEN:
        return ""
    if "！" <= c <= "～":  # full-width forms of ASCII
        return chr(ord(c) - 0xFEE0)
    return str(int(c)) if c.isdecimal() else _LOOK_ALIKE.get(c) or _SIGNS.get(c, c)


def _plain_address(found: re.Match) -> str:
    return "@" if found[1] else "."


def _plain_number(found: re.Match) -> str:
    plus, digit, dot = found.groups()
    return "+" if plus else _DIGIT_OF[digit] if digit else "." if dot else ""


#: Where to look, which parts to rewrite there, and how. Parts None: the whole place.
_RULES: tuple[tuple[re.Pattern, re.Pattern | None, Callable[[re.Match], str]], ...] = (
    (_WIDE, None, _plain_character),
    (_BRACKETED, None, _plain_address),
    (_ADDRESS, _ADDRESS_SIGN, _plain_address),
    (_HALF_ADDRESS, _ADDRESS_SIGN, _plain_address),
    (_NAME, _ADDRESS_SIGN, _plain_address),
    (_NUMBER, _NUMBER_PART, _plain_number),
    (_DOTTED, _ADDRESS_SIGN, _plain_address),
)


def undisguise(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` in plain form, with the source's start and end for each of its characters; None if nothing is disguised."""
    starts = ends = None
    for places, parts, plain in _RULES:
        if places is _BRACKETED and len(lower := text.lower()) == len(text):
            text = lower
        changes = [
            (part.start(), part.end(), new)
            for place in places.finditer(text)
            for part in (parts.finditer(text, *place.span()) if parts else (place,))
            if (new := plain(part)) != part[0]
        ]
        if not changes:
            continue
        if starts is None:
            starts, ends = np.arange(len(text)), np.arange(1, len(text) + 1)
        pieces, from_, to, at = [], [], [], 0
        for start, end, new in changes:
            pieces += text[at:start], new
            from_ += starts[at:start], np.full(len(new), starts[start])
            to += ends[at:start], np.full(len(new), ends[end - 1])
            at = end
        text = "".join(pieces) + text[at:]
        starts, ends = np.concatenate((*from_, starts[at:])), np.concatenate((*to, ends[at:]))
    return None if starts is None else (text, starts, ends)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> Iterator[tuple[int, int, int]]:
    """Number of the kind, start and end of all that ``text`` shows, kind by kind and from left to right."""
    free = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            yield 0, start, found.end()
            free = found.end()
    for found in _IP.finditer(text):
        parts = [part.lstrip("0") for part in found[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            yield 1, *found.span()
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            yield 2, *found.span()
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found[0])) <= 15:
            yield 3, *found.span()


def private_spans(text: str) -> list[tuple[int, int, int, bool]]:
    """Kind, start, end and whether it was disguised, sorted; a disguised one is left out if a plain one covers it."""
    shown = list(identifiers(text))
    spans = [(*span, False) for span in shown]
    if plain := undisguise(text):
        clear, starts, ends = plain
        for kind, start, end in identifiers(clear):
            start, end = int(starts[start]), int(ends[end - 1])
            if not any(s <= start and end <= e for _, s, e in shown):
                spans.append((kind, start, end, True))
    return sorted(spans)


def find_private_data(documents: DataFrame) -> DataFrame:
    """``documents`` with ``private``: ``kind``, ``start``, ``end`` (exclusive) and ``disguised`` of each identifier in ``text``.

    Places are counted in characters. Spans are sorted by kind (see ``KINDS``) and start; those of different kinds may
    overlap, and a disguised one may hold a plain one. Null and empty texts have none. Rows are treated one by one, so
    repeated rows and no rows need no rule; an old column ``private`` is replaced, all others stay.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, disguised: boolean>>")
    def spans_of(texts: pa.Array) -> pa.Array:
        found = [private_spans(text) if text else [] for text in texts.to_pylist()]
        flat = [span for spans in found for span in spans]
        columns = [pa.array([KINDS[span[0]] for span in flat], pa.string())]
        columns += [pa.array([span[i] for span in flat], kind) for i, kind in ((1, pa.int32()), (2, pa.int32()), (3, pa.bool_()))]
        struct = pa.StructArray.from_arrays(columns, ["kind", "start", "end", "disguised"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32)), struct)

    return documents.withColumn("private", spans_of("text"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def private_data(spark: SparkSession, location: str) -> DataFrame:
    """Private data in every text of ``documents``: how much stands there undisguised, and the places of all of it."""
    found = find_private_data(spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text"))
    shown = F.filter("private", lambda s: ~s["disguised"])
    counts = [F.size(F.filter(shown, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(shown), 256).alias("base_sha256"), _written(F.col("private")).alias("spans"))
