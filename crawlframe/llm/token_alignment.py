"""Which tokens of two tokenizers stand for the same bytes of a text, and how usual each pairing is in the collection.

Both tokenizers report where their tokens lie in the text. Places where a token of each ends cut the text into groups, the
smallest pieces that both can express. In plain ASCII the reported spans settle the places; elsewhere tokens may end inside
a character, and their decoded bytes tell where. A word always starts a group, so each task keeps the groups of the words
it has met and aligns only new ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import broadcast_if_small, checkpoint, checkpoint_counted

#: A task keeps up to twice as many words (about 200 MB), and takes texts of so many characters at a time.
WORDS_KEPT, CHARACTERS_AT_ONCE = 200_000, 2_000_000
#: Pairings beyond this many (about 200 MB) are joined by a shuffle instead of being sent to every executor.
PAIRS_SENT = 3_000_000

#: Where a word starts: at a space or line break between other characters, and at punctuation after a letter.
_PUNCTUATION = r"!-/:-@\[-^`{-~"
_WORD_START = re.compile(rf"(?=[ \n{_PUNCTUATION}])(?:(?<=\S)(?=[ \n]\S)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[{_PUNCTUATION}]))")
#: A word that any other may follow.
_LEAD = " a"
_BLOCK = 2_000
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])


def _byte_level_table() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: visible ones are themselves, the others follow from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Aligns texts under a byte-level BPE (``tokenizers`` JSON file) and a SentencePiece model with byte fallback."""

    def __init__(self, byte_bpe: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        byte_of = _byte_level_table()
        self.bytes_a = {i: bytes(byte_of.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i).replace("▁", " ") for i in range(self.b.get_piece_size())]
        plain = [not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i)) for i in range(len(pieces))]
        if any(_WORD_START.search(piece) for piece in compress(pieces, plain)):
            raise ValueError("the model has pieces that reach over the start of a word")
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.encode() for i, piece in enumerate(pieces)]
        # How a token is written, inside its group and at the end of it.
        self.written_a = np.array([f"{i}{mark}".encode() for i in range(max(self.bytes_a) + 1) for mark in ",|"], object)
        self.written_b = np.array([f"{i}{mark}".encode() for i in range(len(pieces)) for mark in ",;"], object)
        self.words: dict[str, tuple[int, bytes, bytes] | None] = {}
        self.older: dict[str, tuple[int, bytes, bytes] | None] = {}

    def _tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Token numbers and byte ends of ``text``, which starts with a space, under both; None if either loses bytes."""
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        a, b = found.ids, [piece.id for piece in pieces]
        decoded_a, decoded_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if b"".join(decoded_a) != data or b"".join(decoded_b) != data:
            return None
        if text.isascii():
            ends_a, ends_b = np.array([end for _, end in found.offsets]), np.array([piece.end + 1 for piece in pieces])
        else:
            ends_a, ends_b = (np.cumsum([len(token) for token in tokens]) for tokens in (decoded_a, decoded_b))
        return np.array(a), ends_a, np.array(b), ends_b

    def _learn(self, words: list[str]) -> None:
        """Add for each of ``words`` its number of ``a`` tokens, its groups written out, and all pairs of linked tokens."""
        tokens = self._tokens(_LEAD + "".join(words))
        if tokens is None:
            if len(words) == 1:
                self.words[words[0]] = None
            else:
                self._learn(words[: len(words) // 2])
                self._learn(words[len(words) // 2 :])
            return
        a, ends_a, b, ends_b = tokens
        last_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        last_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        to_a, to_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        n_a, n_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.repeat(to_b - n_b, n_a)] = self.written_a[2 * a + last_a]
        written[np.arange(len(b)) + np.repeat(to_a, n_b)] = self.written_b[2 * b + last_b]
        written = written.tolist()
        # Each token of a group's first kind comes with all of its second kind.
        partners = np.repeat(n_b, n_a)
        to_link = np.cumsum(partners)
        second = np.arange(to_link[-1]) + np.repeat(np.repeat(to_b - n_b, n_a) - to_link + partners, partners)
        pairs = (np.repeat(a, partners) << 32 | b[second]).tobytes()
        group = np.searchsorted(ends_a[last_a], np.cumsum([len(_LEAD), *(len(word.encode()) for word in words)]))
        ends = list(zip(*(x[group].tolist() for x in (to_a, to_a + to_b, 8 * to_link[to_a - 1]))))
        for word, (from_a, start, link), (end_a, end, end_link) in zip(words, ends, ends[1:]):
            self.words[word] = end_a - from_a, b"".join(written[start:end]), pairs[link:end_link]

    def prepare(self, texts: Sequence[list[str]]) -> None:
        """Learn the words that are new in ``texts``."""
        if len(self.words) > WORDS_KEPT:
            self.words, self.older = {}, self.words
        new = set().union(*texts) - self.words.keys()
        known = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in known)
        kinds: dict[str, list[str]] = {"ascii": [], "other": []}
        for word in sorted(new - known):
            if word[1:2].isspace() or word[-1:].isspace():  # it would join the white space of its neighbour
                self._learn([word])
            else:
                kinds["ascii" if word.isascii() else "other"] += [word] if word[0] in " \n" else [_LEAD, word]
        for words in kinds.values():
            for at in range(0, len(words), _BLOCK):
                self._learn(words[at : at + _BLOCK])

    def align(self, words: list[str]) -> tuple[int, int, int, str, np.ndarray]:
        """Tokens of each kind, groups, the hash of the groups written out, and all pairs of linked tokens of a text.

        Nothing if a tokenizer can't give the text back.
        """
        found = [self.words[word] for word in words]
        if not found or None in found:
            return 0, 0, 0, "", np.empty(0, np.int64)
        n_a, groups, links = zip(*found)
        groups, n_a = b"".join(groups)[:-1], sum(n_a)
        n_groups = groups.count(b"|")
        n_b = groups.count(b",") + 2 * n_groups - n_a
        return n_a, n_b, n_groups, hashlib.sha256(groups).hexdigest(), np.frombuffer(b"".join(links), np.int64)


def _portions(texts: list[str | None]) -> Iterator[list[list[str]]]:
    """The words of each text, for a bounded number of characters at a time."""
    portion, size = [], 0
    for text in texts:
        portion.append(_WORD_START.split(" " + text) if text else [])
        size += len(text or "")
        if size >= CHARACTERS_AT_ONCE:
            yield portion
            portion, size = [], 0
    yield portion


def align_texts(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """``doc_id`` with ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups_sha256`` and ``links`` of each text.

    ``links`` has each pair of linked tokens once, with the number ``n`` of its places. The files are read by each task.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(byte_bpe, piece_model)
            done = 0
            for portion in _portions(batch.column("text").to_pylist()):
                aligner.prepare(portion)
                rows = [aligner.align(words) for words in portion]
                counted = [np.unique(row[4], return_counts=True) for row in rows]
                pairs, times = (np.concatenate([np.empty(0, np.int64), *(c[i] for c in counted)]) for i in (0, 1))
                link = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (pairs >> 32, pairs & 0xFFFFFFFF, times)], fields=list(_LINK))
                offsets = np.cumsum([0, *(len(c[0]) for c in counted)]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(done, len(rows)),
                    **{name: pa.array([row[i] for row in rows], pa.int64()) for i, name in enumerate(("n_a", "n_b", "n_groups"))},
                    "n_links": pa.array([len(row[4]) for row in rows], pa.int64()),
                    "groups_sha256": pa.array([row[3] for row in rows], pa.string()),
                    "links": pa.ListArray.from_arrays(pa.array(offsets), link),
                })
                done += len(rows)

    kind = documents.schema["doc_id"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {numbers}, links array<struct<a: int, b: int, n: int>>")


def token_alignment(documents: DataFrame, byte_bpe: str, piece_model: str) -> DataFrame:
    """Per document, its tokens and groups, and how its links compare with all links of the collection.

    A space is set before each text. The count of a pair of token numbers is the number of documents that link it
    anywhere. ``n_best`` counts the links whose pair has the highest count of its ``a`` token (several may), ``count_sum``
    adds up the counts of all links. Texts that are null, empty, or that a tokenizer can't give back byte for byte have
    no tokens: all numbers are 0 and ``groups_sha256`` is empty. Each row is a document of its own, also with a repeated
    or null doc_id; other columns are ignored; no rows give no rows.
    """
    texts = checkpoint(align_texts(documents, byte_bpe, piece_model).withColumn("row", F.monotonically_increasing_id()))
    links = texts.select("row", F.explode("links").alias("l")).select("row", "l.*")
    counts, n_counts = checkpoint_counted(links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count")))
    highest = broadcast_if_small(counts.groupBy("a").agg(F.max("count").alias("highest")))
    rated = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    sums = links.join(broadcast_if_small(rated, PAIRS_SENT, n_counts), ["a", "b"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return texts.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )


def tokenizer_links(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """``token_alignment`` of all ``documents`` under the two tokenizers in the folder ``tokenizers`` (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{location}/documents.parquet")
    return token_alignment(documents, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
