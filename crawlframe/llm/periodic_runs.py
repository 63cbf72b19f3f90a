"""Stretches of a text that repeat the same words over and over, and the texts with each stretch cut to one turn.

A run is a maximal stretch of words with a period. Texts are compressed by recompression: alternately, blocks of one
symbol and pairs of neighbouring symbols get names, the same name wherever they come again, until one symbol is left. In the
layers of names, how far two places of a text agree is found in a few steps up and down, however long the answer is.
Each period p looks at every p-th word only: a run with that period has one of them with its equal p words later.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has so many words at least, and two turns.
LEAST_WORDS = 12

_AT_ONCE = 1 << 20
_RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


class Layer(NamedTuple):
    """The symbols of one layer, and for each its place in the layer above; ``first`` has the places where those above start."""

    symbols: np.ndarray
    above: np.ndarray
    first: np.ndarray
    blocks: bool


def _layer(symbols: np.ndarray, starts: np.ndarray, blocks: bool) -> Layer:
    """``starts`` marks the symbols that start one of the layer above."""
    return Layer(symbols, np.cumsum(starts) - 1, np.append(np.flatnonzero(starts), len(symbols)), blocks)


def recompress(symbols: np.ndarray) -> list[Layer]:
    """All layers over ``symbols`` (numbers from 0), up to the one below the last symbol."""
    layers, random = [], np.random.default_rng(1)
    while len(symbols) > 1:
        starts = np.append(True, symbols[1:] != symbols[:-1])
        if not starts.all():
            layers.append(_layer(symbols, starts, blocks=True))
            lengths, names = np.diff(layers[-1].first), symbols[starts]
            names[lengths > 1] = names.max() + 1 + np.unique(names[lengths > 1] << 32 | lengths[lengths > 1], return_inverse=True)[1]
            symbols = np.unique(names, return_inverse=True)[1]
        if len(symbols) > 1:
            left = random.random(symbols.max() + 1)[symbols] < 0.5
            second = np.append(False, left[:-1] & ~left[1:])
            if second.any():
                layers.append(_layer(symbols, ~second, blocks=False))
                ends = np.flatnonzero(second)
                names, paired = symbols[~second], second[np.minimum(np.flatnonzero(~second) + 1, len(second) - 1)]
                paired &= np.flatnonzero(~second) + 1 < len(second)
                names[paired] = names.max() + 1 + np.unique(symbols[ends - 1] << 32 | symbols[ends], return_inverse=True)[1]
                symbols = np.unique(names, return_inverse=True)[1]
    return layers


def mirrored(layers: list[Layer]) -> list[Layer]:
    """The layers of the reversed text."""
    return [
        Layer(x.symbols[::-1], x.above[-1] - x.above[::-1], len(x.symbols) - x.first[::-1], x.blocks)
        for x in layers
    ]


def common_lengths(layers: list[Layer], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many symbols are equal from each place of ``one`` and ``other`` on (never the same place, and a difference follows)."""
    x, y, open_ = one.copy(), other.copy(), np.arange(len(one))
    parted = []  # the queries that part in each layer, at unequal symbols
    for symbols, above, first, _ in layers:
        a, b = x[open_], y[open_]
        up_a, up_b = above[a], above[b]
        start = (first[up_a] == a) & (first[up_b] == b)
        rest_a, rest_b = first[up_a + 1] - a, first[up_b + 1] - b
        step = np.where(~start & (symbols[a] == symbols[b]), np.minimum(rest_a, rest_b), 0)
        goes_up = start | ((step > 0) & (rest_a == rest_b))
        x[open_], y[open_] = np.where(goes_up, up_a + (step > 0), a + step), np.where(goes_up, up_b + (step > 0), b + step)
        parted.append(open_[~goes_up])
        open_ = open_[goes_up]
    down = parted[-1]
    for (symbols, _, first, blocks), here in zip(layers[-2::-1], parted[-2::-1]):
        a, b = first[x[down]], first[y[down]]
        shared = np.minimum(first[x[down] + 1] - a, first[y[down] + 1] - b) if blocks else 1
        step = np.where(symbols[a] == symbols[b], shared, 0)
        x[down], y[down] = a + step, b + step
        down = np.concatenate((down, here))
    return x - one


def _grid(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at in ``n`` words, in bounded portions."""
    periods = np.arange(1, n // 2 + 1)
    # Equal words p apart go on for p words or more, and for LEAST_WORDS - p.
    steps = np.maximum(periods, LEAST_WORDS - periods)
    counts = -(-(n - periods) // steps)
    total = np.cumsum(counts)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if n > 1 else 0, _AT_ONCE))
    for at, to in zip(cuts, np.append(cuts[1:], len(periods))):
        number = np.arange(counts[at:to].sum()) - np.repeat(total[at:to] - counts[at:to] - (total[at] - counts[at]), counts[at:to])
        yield number * np.repeat(steps[at:to], counts[at:to]), np.repeat(periods[at:to], counts[at:to])


def _may_have_runs(words: np.ndarray) -> bool:
    """Whether any half of the shortest run comes twice, without which there is no run."""
    half = LEAST_WORDS // 2
    if len(words) < LEAST_WORDS:
        return False
    keys = np.zeros(len(words) - half + 1, np.uint64)
    for i in range(half):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(keys)].astype(np.uint64) + np.uint64(1)
    keys.sort()
    return bool((keys[1:] == keys[:-1]).any())


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text, given as word numbers, its runs as rows of start, length and smallest period, in this order."""
    none = np.empty((0, 3), np.int64)
    chosen = [i for i, words in enumerate(texts) if _may_have_runs(words)]
    found = [none] * len(texts)
    if not chosen:
        return found
    # Marks that come once each stand around the texts, so that equal stretches end with them.
    mark = max(int(texts[i].max()) for i in chosen) + 1
    parts = [np.array([mark])]
    for number, i in enumerate(chosen, mark + 1):
        parts += [texts[i], np.array([number])]
    symbols = np.concatenate(parts).astype(np.int64)
    forward = recompress(np.unique(symbols, return_inverse=True)[1])
    backward, at = mirrored(forward), 1
    for i in chosen:
        n, runs = len(texts[i]), [none]
        for place, period in _grid(n):
            equal = texts[i][place] == texts[i][np.minimum(place + period, n - 1)]
            one, period = at + place[equal], period[equal]
            other = one + period
            start = one - common_lengths(backward, len(symbols) - one, len(symbols) - other)
            length = other + common_lengths(forward, one, other) - start
            long = length >= np.maximum(LEAST_WORDS, 2 * period)
            runs.append(np.stack((start[long] - at, length[long], period[long]), axis=1))
        runs = np.unique(np.concatenate(runs), axis=0)
        # Multiples of a period give the same stretch.
        runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
        found[i] = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
        at += n + 1
    return found


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run has after its first turn."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]


def _portions(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    portion, size = [], 0
    for text in texts.cast(pa.large_binary()).to_pylist():
        portion.append((text or b"").split())
        size += len(portion[-1])
        if size >= _AT_ONCE // 4:
            yield portion
            portion, size = [], 0
    yield portion


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` (start, length and period, in words) and ``collapsed``, the words left with one space between.

    Words are separated by ASCII white space. A run has ``LEAST_WORDS`` words and two turns of its smallest period at
    least, and no neighbouring word goes on with it; runs may overlap. A word goes if any run has it after its first
    turn. Null and empty texts have no words, so no runs and an empty rest. Rows are treated one by one, so repeated rows
    and no rows need no rule; old columns ``runs`` and ``collapsed`` are replaced, all others stay.
    """

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def runs_of(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for portion in _portions(texts):
            numbers: dict[bytes, int] = {}
            found = find_runs([np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in portion])
            runs += found
            collapsed += [b" ".join(_without_repeats(words, r) if len(r) else words) for words, r in zip(portion, found)]
        rows = np.concatenate([np.empty((0, 3), np.int64), *runs])
        struct = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=list(_RUN))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32)), struct)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    kept = [name for name in documents.columns if name.lower() not in ("runs", "collapsed")]
    return documents.select(*kept, runs_of("text").alias("_found")).select(*kept, "_found.*")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document, the number of its runs, its longest run, and SHA-256 digests of all runs and of the collapsed text.

    The longest run is the first of the longest, ``exponent_milli`` a thousandth of its turns; all four are null without a run.
    See ``periodic_runs`` for odd texts and rows.
    """
    found = periodic_runs(documents.select("doc_id", "text"))
    order = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[x].cast("string") for x in ("start", "length", "period"))), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), order.alias("longest"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.col3")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
