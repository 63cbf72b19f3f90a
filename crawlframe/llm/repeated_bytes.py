"""Every byte that lies in a 100-byte string found earlier in the collection, and the texts without those bytes.

Sorting the suffixes at all byte positions would move many times the input. Positions are therefore taken in segments:
neighbouring windows of ``WINDOW`` bytes whose smallest hashed ``ANCHOR``-byte string is the same one. Equal windows have
equal anchors, so only segments with a repeated anchor can hold repeated windows. Equal texts and segments are settled
as a whole. Segments that share their anchor but not all of their bytes are cut once more, by the bytes beside the anchor,
and only windows that are still open then are compared one by one. No step gathers the places of an anchor in one task.
The texts are read again for each step instead of being stored in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators.ranking import global_rank
from crawlframe.session import broadcast_if_small, checkpoint, checkpoint_counted, union_all

#: Length of the strings that count as repeated, and of the anchors inside them.
WINDOW = 100
ANCHOR = 40
#: A window has this many bytes or more on one side of its anchor.
BESIDE = (WINDOW - ANCHOR) // 2

_SPAN = WINDOW - ANCHOR + 1
_CHUNK = 1 << 17
_ODD = 0x9E3779B97F4A7C15
#: Hashes are marked in a bitmap with 16 bits or more for each, made in parts of 2^_PART_BITS bits. It has between 2^22 and
#: 2^30 bits (128 MB): with more hashes than that it lets more needless candidates pass, and loses none.
_LEAST_MAP_BITS, _MOST_MAP_BITS, _PART_BITS = 22, 30, 21
#: Lowest bits of a hash that no bitmap looks at.
_UNUSED_BITS = 16
_BYTE_CODES = np.random.Generator(np.random.PCG64(100)).integers(0, 1 << 63, 256, dtype=np.uint64)
_POWERS, _INVERSES = (np.cumprod(np.full(2 * _CHUNK + WINDOW, x, np.uint64)) for x in (_ODD, pow(_ODD, -1, 1 << 64)))
_PLACE = "document long, part long, start long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(29))


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``_hashes`` takes the hash of any piece of ``data``."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * _POWERS[: len(data)])))


def _hashes(sums: np.ndarray, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    return _mixed((sums[end] - sums[first]) * _INVERSES[: len(sums)][first])


def _all_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on."""
    return _hashes(sums, slice(0, len(sums) - length), slice(length, None))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a column in one array, and where each value starts (and the last one ends)."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``WINDOW`` bytes from each position on."""
    pieces = (data[at : at + _CHUNK + WINDOW - 1] for at in range(0, len(data) - WINDOW + 1, _CHUNK))
    return np.concatenate([np.empty(0, np.uint64), *(_all_hashes(_sums(piece), WINDOW) for piece in pieces)])


def _cuts(offsets: np.ndarray) -> np.ndarray:
    """Where each text starts, and every ``_CHUNK`` bytes from there on."""
    counts = -(-np.diff(offsets) // _CHUNK)
    text = np.repeat(np.arange(len(counts)), counts)
    return offsets[text] + _CHUNK * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))


def segments(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The segments of texts that lie one behind the other in ``data``, in blocks.

    Each has the number of its text, its first window (a place in ``data``), its number of windows, the hashes of its
    anchor and of all its bytes, and whether the anchor comes twice in it. No window reaches into the next text.
    A text has the same segments whatever stands around it, so that they are found again when texts are read in other batches.
    """
    starts = _cuts(offsets)
    bounds = np.concatenate((starts, np.maximum(offsets[1:] - (WINDOW - 1), offsets[:-1])))
    blocks = starts[np.unique(starts // _CHUNK, return_index=True)[1]]  # each up to two chunks long
    for at, end_of_block in zip(blocks, np.append(blocks[1:], len(data))):
        if len(data) - at < WINDOW:
            break
        sums = _sums(data[at : end_of_block + WINDOW - 1])
        grams = _all_hashes(sums, ANCHOR)
        lowest = _lowest(grams, _SPAN)
        cuts = np.concatenate(([True], lowest[1:] != lowest[:-1], [True]))
        cuts[bounds[(bounds >= at) & (bounds < at + len(lowest))] - at] = True
        cuts = np.flatnonzero(cuts)
        text = np.searchsorted(offsets, cuts[:-1] + at, "right") - 1
        inside = cuts[:-1] + at + WINDOW <= offsets[np.minimum(text + 1, len(offsets) - 1)]
        text, first, end = text[inside], cuts[:-1][inside], cuts[1:][inside]
        anchors, reach = lowest[first], np.arange(_SPAN)
        leftmost = first + np.argmax(grams[first[:, None] + reach] == anchors[:, None], axis=1)
        rightmost = end + _SPAN - 2 - np.argmax(grams[(end - 1)[:, None] + reach[::-1]] == anchors[:, None], axis=1)
        yield text, at + first, end - first, anchors, _hashes(sums, first, end + WINDOW - 1), leftmost != rightmost


def _marks(bits: pd.DataFrame) -> pd.DataFrame:
    """One part of the bitmap, from the distinct bits to set in it."""
    part = np.zeros(1 << _PART_BITS, bool)
    part[bits["bit"].to_numpy() & (len(part) - 1)] = True
    return pd.DataFrame({"part": [bits["part"].iloc[0]], "marks": [np.packbits(part).tobytes()]})


def _shifts(map_bits: int) -> tuple[int, int]:
    """How far to shift a hash for each of the two bits that stand for it in a bitmap of 2^``map_bits`` bits."""
    return 64 - map_bits, _UNUSED_BITS


def _bitmap(hashes: DataFrame, n: int) -> np.ndarray:
    """A bitmap of ``hashes`` (one long column), of which there are ``n`` at most."""
    map_bits = min(max((16 * n).bit_length(), _LEAST_MAP_BITS), _MOST_MAP_BITS)
    mask = F.lit((1 << map_bits) - 1)
    both = F.array(*(F.shiftrightunsigned(hashes.columns[0], shift).bitwiseAND(mask) for shift in _shifts(map_bits)))
    bits = hashes.select(F.explode(both).alias("bit")).distinct()
    parts = bits.withColumn("part", F.shiftright("bit", _PART_BITS)).groupBy("part").applyInPandas(_marks, "part long, marks binary")
    bitmap = np.zeros((1 << (map_bits - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for row in parts.collect():
        bitmap[row["part"]] = np.frombuffer(row["marks"], np.uint8)
    return bitmap.ravel()


def _is_marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the bitmap: surely so for those that are, and for few others."""
    mask = np.uint64(8 * len(bitmap) - 1)
    bits = (((hashes >> np.uint64(shift)) & mask).astype(np.int64) for shift in _shifts(int(mask).bit_length()))
    first, second = ((bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 for bit in bits)
    return (first & second).astype(bool)


def _place_hashes(document: np.ndarray, part: np.ndarray, start: np.ndarray) -> np.ndarray:
    out = np.zeros(len(start), np.uint64)
    for numbers in (document, part, start):
        out = _mixed(out + numbers.astype(np.int64).view(np.uint64) + np.uint64(_ODD))
    return out


def _unmarked_dropped(batch: pa.RecordBatch, bitmap: np.ndarray) -> pa.RecordBatch:
    """The texts whose place is marked."""
    document, part = (batch.column(name).to_numpy() for name in ("document", "part"))
    return batch.filter(pa.array(_is_marked(bitmap, _place_hashes(document, part, np.zeros(len(batch))))))


def _hashed_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        places = (batch[name].to_numpy(np.int64) for name in ("document", "part", "start"))
        yield pd.DataFrame({"place": _place_hashes(*places).view(np.int64)})


def _windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Row number and place inside the row of each window of the segments in ``batch``, with where its core starts and the
    hashes of its core and of itself.

    The core is the anchor with the ``BESIDE`` bytes before it, or with those after it if the window starts too late for that.
    Equal windows have equal cores.
    """
    data, offsets = _flat(batch.column("bytes"))
    counts = np.diff(offsets) - (WINDOW - 1)
    row = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[row] + inside
    place = np.empty(len(at), np.int64)
    core, window = np.empty(len(at), np.uint64), np.empty(len(at), np.uint64)
    anchors = batch.column("anchor").to_numpy().view(np.uint64)
    # Bounded pieces of ``data``, each with whole rows.
    cuts = np.searchsorted(offsets, np.arange(0, len(data), _CHUNK))
    for first, end in zip(cuts, np.append(cuts[1:], len(counts))):
        here = slice(*np.searchsorted(row, (first, end)))
        if here.start < here.stop:
            base = offsets[first]
            sums = _sums(data[base : offsets[end]])
            grams, start = _all_hashes(sums, ANCHOR), at[here] - base
            of_row = np.repeat(np.arange(first, end), np.diff(offsets[first : end + 1]))[: len(grams)]
            places = np.flatnonzero(grams == anchors[of_row])
            anchor = places[np.searchsorted(places, start)]
            left = np.where(anchor - start >= BESIDE, anchor - BESIDE, anchor)
            place[here], core[here] = base + left, _hashes(sums, left, left + ANCHOR + BESIDE)
            window[here] = _hashes(sums, start, start + WINDOW)
    return row, inside, place, core, window


def _later_places(rows: DataFrame, keys: list[str], firsts: DataFrame) -> DataFrame:
    """The ``rows`` that have the same ``keys`` as an earlier place, which ``firsts`` names."""
    place = F.struct("document", "part", "start")
    return rows.join(firsts.select(*keys, "first"), keys).where(place > F.col("first")).drop("first")


def _places(batch: pa.RecordBatch, row: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
    document, part, start = (batch.column(name).to_numpy()[row] for name in ("document", "part", "start"))
    return {"document": document, "part": part, "start": start + inside}


def _settle(held: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """What follows from whole contents alone: the later places of each, and the first places of those that stay open.

    ``held`` has a place, its number of windows, their common ``anchor``, a hash of their ``content`` and whether the anchor
    comes ``twice`` in it. Contents stay open if others share their anchor, or if they may repeat themselves.
    """
    firsts = checkpoint(
        held.groupBy("anchor", "content")
        .agg(F.min(F.struct("document", "part", "start")).alias("first"), F.max("twice").alias("twice"), F.count(F.lit(1)).alias("n"))
    )
    copies = _later_places(held.select(*held.columns[:6]), ["anchor", "content"], firsts.where("n > 1"))
    unlike = checkpoint(
        firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.max("twice").alias("loops")).where("contents > 1 or loops")
    )
    return copies, *checkpoint_counted(firsts.join(unlike.select("anchor"), "anchor").select("first.*"))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """The byte ranges of each text that repeated strings cover: ``document``, ``part`` and sorted ``ranges`` (start, end).

    ``documents`` has ``document`` and ``part`` (long, not null), which name a text and put all texts in order, and
    ``text`` (not null). Texts without such ranges have no row.
    """
    context, place = documents.sparkSession.sparkContext, F.struct("document", "part", "start")
    texts, n_texts = checkpoint_counted(documents.select(
        "document", "part", F.lit(0).cast("long").alias("start"),
        (F.octet_length("text") - (WINDOW - 1)).cast("long").alias("count"), F.unhex(F.sha2("text", 256)).alias("content"),
    ).where("count > 0"))
    first_texts = texts.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    equal_texts = _later_places(texts, ["content"], first_texts.where("n > 1"))
    distinct = context.broadcast(_bitmap(first_texts.select("first.*").mapInPandas(_hashed_places, "place long"), n_texts))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, found, _, twice in segments(*_flat(_unmarked_dropped(batch, distinct.value).column("text"))):
                # Only a bitmap is made of them; without the unused bits they take less space on their way.
                found = found >> np.uint64(_UNUSED_BITS) << np.uint64(_UNUSED_BITS)
                yield pa.record_batch({"anchor": np.concatenate((found, found[twice])).view(np.int64)})

    often = documents.mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    repeated = context.broadcast(_bitmap(*checkpoint_counted(often.select("anchor"))))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _unmarked_dropped(batch, distinct.value)
            data, offsets = _flat(batch.column("text"))
            document, part = (batch.column(name).to_numpy() for name in ("document", "part"))
            for found in segments(data, offsets):
                marked = _is_marked(repeated.value, found[3])
                text, first, count, anchor, content, twice = (x[marked] for x in found)
                yield pa.record_batch({
                    "document": document[text], "part": part[text], "start": first - offsets[text], "count": count,
                    "anchor": anchor.view(np.int64), "content": content.view(np.int64), "twice": twice,
                })

    held = checkpoint(documents.mapInArrow(candidates, f"{_PLACE}, count long, anchor long, content long, twice boolean"))
    copies, open_places, n_open = _settle(held)
    open_places = checkpoint(global_rank(open_places, ["document", "part", "start"], name="number", kind="long"))
    opened = context.broadcast(_bitmap(open_places.mapInPandas(_hashed_places, "place long"), n_open))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = _unmarked_dropped(batch, distinct.value)
            data, offsets = _flat(batch.column("text"))
            document, part = (batch.column(name).to_numpy() for name in ("document", "part"))
            for text, first, count, anchor, _, _ in segments(data, offsets):
                places = document[text], part[text], first - offsets[text]
                marked = np.flatnonzero(_is_marked(opened.value, _place_hashes(*places)))
                pieces = [data[first[i] : first[i] + count[i] + WINDOW - 1].tobytes() for i in marked]
                yield pa.record_batch({
                    **{name: values[marked] for name, values in zip(("document", "part", "start"), places)},
                    "anchor": anchor[marked].view(np.int64), "bytes": pa.array(pieces, pa.binary()),
                })

    # The bitmap spares most needless pieces the way here. The join drops the rest, so that an anchor brings each content once.
    pieces = checkpoint(
        documents.mapInArrow(contents, f"{_PLACE}, anchor long, bytes binary")
        .join(open_places.hint("merge"), ["document", "part", "start"])
    )

    # Windows that share their anchor and what is beside it, the core, are settled in the same way.
    def cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, inside, at, core, window = _windows(batch)
            first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
            count = np.diff(np.append(first, len(at)))
            # Windows next to each other are equal to others when their first and last ones are, as long as they overlap.
            content = _mixed(window[first] + _mixed(window[first + count - 1] + count.astype(np.uint64)))
            yield pa.record_batch({
                **_places(batch, row[first], inside[first]), "count": count, "anchor": core[first].view(np.int64),
                "content": content.view(np.int64), "twice": np.zeros(len(first), bool),
            })

    near_copies, unlike, n_unlike = _settle(checkpoint(pieces.mapInArrow(cores, f"{_PLACE}, count long, anchor long, content long, twice boolean")))
    differing = context.broadcast(_bitmap(unlike.mapInPandas(_hashed_places, "place long"), n_unlike))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, inside, at, _, window = _windows(batch)
            fresh = np.append(True, at[1:] != at[:-1])[: len(at)]
            first = _places(batch, row[fresh], inside[fresh])
            marked = _is_marked(differing.value, _place_hashes(*first.values()))[np.cumsum(fresh) - 1]
            place = batch.column("number").to_numpy()[row[marked]] * _CHUNK + inside[marked]
            yield pa.record_batch({"window": window[marked].view(np.int64), "place": place})

    def window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            found = batch.column("window").to_numpy().view(np.uint64) >> np.uint64(_UNUSED_BITS) << np.uint64(_UNUSED_BITS)
            yield pa.record_batch({"window": found.view(np.int64)})

    often = pieces.mapInArrow(window_hashes, "window long").groupBy("window").count().where("count > 1")
    shared = context.broadcast(_bitmap(*checkpoint_counted(often.select("window"))))

    def shared_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in windows(batches):
            yield batch.filter(pa.array(_is_marked(shared.value, batch.column("window").to_numpy().view(np.uint64))))

    # Windows are the most rows of all. Only those that come more than once, and few others, travel with their place, as one
    # number. Making them again is cheaper than keeping them.
    single = pieces.mapInArrow(shared_windows, "window long, place long")
    earliest = single.groupBy("window").agg(F.min("place").alias("first"))
    again = single.join(earliest, "window").where("place > first").select(
        F.floor(F.col("place") / _CHUNK).alias("number"), (F.col("place") % _CHUNK).cast("int").alias("inside")
    )
    inside = again.groupBy("number").agg(F.sort_array(F.collect_list("inside")).alias("inside"))
    before, after = (lambda i, step=step: F.get("inside", i + step) for step in (-1, 1))
    runs = F.arrays_zip(
        F.filter("inside", lambda x, i: (i == 0) | (before(i) != x - 1)).alias("first"),
        F.filter("inside", lambda x, i: after(i).isNull() | (after(i) != x + 1)).alias("last"),
    )
    spans = F.transform(runs, lambda r: F.struct((F.col("start") + r["first"]).alias("start"), (F.col("start") + r["last"] + WINDOW).alias("end")))
    span = F.struct("start", (F.col("start") + F.col("count") + (WINDOW - 1)).alias("end"))
    covered = [found.select("document", "part", F.array(span).alias("spans")) for found in (equal_texts, copies, near_copies)]
    covered.append(inside.join(open_places, "number").select("document", "part", spans.alias("spans")))
    return checkpoint(
        union_all(covered).groupBy("document", "part").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("ranges"))
    )


def cut(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the sorted, perhaps overlapping ``ranges``, and how many separate runs were cut."""
    kept, at, runs = [], 0, 0
    for start, end in ranges:
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join(kept) + data[at:], runs


def _named(documents: DataFrame) -> DataFrame:
    """``documents`` as ``document`` and ``part``, which order all texts, with ``doc_id`` and ``text``.

    ``part`` is 0, except for ids that several rows have: there it is a hash of the text.
    """
    repeated, n = checkpoint_counted(documents.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_id")))
    part = F.lit(0).cast("long")
    if n:
        documents = documents.join(broadcast_if_small(repeated, known_rows=n), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        part = F.when(F.col("_id").isNotNull() | F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(part)
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    return documents.select("doc_id", document.alias("document"), part.alias("part"), F.coalesce("text", F.lit("")).alias("text"))


def cut_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents, with the bytes ``kept`` and ``n_spans``, the number of runs cut."""

    @F.pandas_udf("kept binary, n_spans long")
    def remaining(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = [cut(t, [] if s is None else list(zip(s.tolist(), e.tolist()))) for t, s, e in zip(texts, starts, ends)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    named = _named(documents.select("doc_id", "text"))
    ranges = repeated_ranges(named.select("document", "part", "text"))
    return (
        named.join(ranges, ["document", "part"], "left")
        .select("doc_id", "text", remaining(F.col("text").cast("binary"), "ranges.start", "ranges.end").alias("r"))
        .select("doc_id", "text", "r.*")
    )


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the SHA-256 of what is left of each text.

    A byte goes if a ``WINDOW``-byte string over it also starts earlier: in a document with a smaller doc_id (null last),
    or further up in the same one. Of texts with one doc_id, the order follows a hash of the text; rows that repeat both
    are one document and lose the same bytes. Null texts are empty. Other columns are ignored; no rows give no rows.
    The texts themselves are in ``cut_texts``.
    """
    size, left = (F.octet_length(name).cast("long") for name in ("text", "kept"))
    return cut_texts(documents).select(
        "doc_id", size.alias("n_bytes"), (size - left).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def deduplicated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What is left of every text of ``documents`` without repeated 100-byte strings, as sizes and a SHA-256."""
    return without_repeated_bytes(spark.read.parquet(f"{location}/documents.parquet"))
