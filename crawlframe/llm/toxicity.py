"""Toxic documents and their offending sentences, learned from document labels alone (multiple-instance learning).

A document is a bag of sentences. Each sentence gets the probability of being toxic from its words; a document is toxic
unless all its sentences are harmless (noisy-or). Only the documents' labels train the word weights, and the trained
sentence probabilities then point to the sentences that made a document toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Training reads at most this many labelled documents (chosen by a hash of their id) and keeps this many words.
SAMPLE_DOCUMENTS = 50_000
VOCABULARY = 1_000
#: A word must occur in so many sample documents to be kept.
LEAST_DOCUMENTS = 5
#: A document or sentence from this score on counts as toxic.
THRESHOLD = 0.7

_SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD = re.compile(r"\w+")
_STEM = 4


def _features(words: list[str]) -> set[str]:
    """The distinct words and their beginnings, which other forms of a word share."""
    return {*words, *(w[:_STEM] + "*" for w in words if len(w) >= _STEM)}


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights and the bias of a sentence; no weights at all if there was nothing to learn from."""

    weights: dict[str, float]
    bias: float

    def sentence_odds(self, text: str) -> list[tuple[str, float]]:
        """Each sentence of ``text`` that has a word, with its log-odds of being toxic."""
        known = self.weights
        out = []
        for sentence in _SENTENCE_END.split(text):
            if words := _WORD.findall(sentence.lower()):
                out.append((sentence, self.bias + sum(known[w] for w in _features(words) if w in known)))
        return out


def _sentence_features(text: str | None, index: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Word numbers of all sentences in a row, the number of them in each sentence, and how many sentences have none."""
    words, sizes, plain = [], [], 0
    for sentence in _SENTENCE_END.split(text or ""):
        found = _WORD.findall(sentence.lower())
        if known := {index[w] for w in _features(found) if w in index}:
            words.extend(known)
            sizes.append(len(known))
        elif found:
            plain += 1
    return words, sizes, plain


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            (toxic if label else clean).update(_features(_WORD.findall((text or "").lower())))
    if words := list(toxic.keys() | clean.keys()):
        yield pd.DataFrame({"word": words, "n_toxic": [toxic[w] for w in words], "n_clean": [clean[w] for w in words]})


def fit_noisy_or(words: np.ndarray, sizes: np.ndarray, sentences: np.ndarray, plain: np.ndarray, toxic: np.ndarray,
                 n_words: int, steps: int = 500, rate: float = 0.1, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Word weights and bias that best explain the labels ``toxic`` of documents through noisy-or (Adam, full batches).

    ``words`` lists the word numbers of all sentences, ``sizes`` how many belong to each; ``sentences`` is the number of
    such sentences per document, ``plain`` the number of its sentences without a known word.
    """
    sentence_of = np.repeat(np.arange(len(sizes)), sizes)
    document_of = np.repeat(np.arange(len(sentences)), sentences)
    theta = np.append(np.zeros(n_words), -6.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = theta[-1] + np.bincount(sentence_of, theta[words], len(sizes))
        harm = np.bincount(document_of, np.logaddexp(0, odds), len(plain)) + plain * np.logaddexp(0, theta[-1])
        # harm is -log P(no toxic sentence); its slope in the negative log-likelihood is 1 for clean documents.
        slope = np.where(toxic, -1 / np.expm1(np.maximum(harm, 1e-9)), 1.0) / len(plain)
        by_sentence = slope[document_of] / (1 + np.exp(-odds))
        bias_slope = by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-theta[-1]))
        gradient = np.append(np.bincount(words, by_sentence[sentence_of], n_words) + decay * theta[:-1], bias_slope)
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    Held-out documents and null labels take no part. Training uses ``SAMPLE_DOCUMENTS`` labelled documents at most; it
    is the only step that does not read everything. Without documents of both kinds the model has no words, and scores 0.
    """
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCUMENTS)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counts = sample.mapInPandas(_word_counts, "word string, n_toxic long, n_clean long")
    counts = counts.groupBy("word").agg(F.sum("n_toxic").alias("t"), F.sum("n_clean").alias("c")).where(f"t + c >= {LEAST_DOCUMENTS}")
    by_label = {bool(r["toxic"]): r["count"] for r in sample.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    if len(by_label) < 2:
        return ToxicityModel({}, -np.inf)
    usual = by_label[True] / sum(by_label.values())
    surprise = (F.col("t") - usual * (F.col("t") + F.col("c"))) / F.sqrt(usual * (1 - usual) * (F.col("t") + F.col("c")))
    top = counts.orderBy(F.abs(surprise).desc(), "word").limit(VOCABULARY).select("word").collect()
    index = {row["word"]: i for i, row in enumerate(top)}

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(*_sentence_features(text, index), bool(label)) for text, label in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame(rows, columns=["words", "sizes", "plain", "toxic"])

    bags = sample.mapInPandas(features, "words array<int>, sizes array<int>, plain long, toxic boolean").toPandas()
    flat = lambda column: np.concatenate([np.asarray(x, np.int64) for x in bags[column]])
    weights, bias = fit_noisy_or(
        flat("words"), flat("sizes"), bags["sizes"].map(len).to_numpy(), bags["plain"].to_numpy(), bags["toxic"].to_numpy(), len(index)
    )
    return ToxicityModel({word: float(weights[i]) for word, i in index.items()}, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``toxicity``: its ``score`` (0 to 1) and the ``offending`` sentences, each with its own score.

    Whole texts are scored. A text that is null or has no words scores 0. Rows are scored one by one, so repeated rows,
    ties and empty tables need no rule; other columns are kept, and an old column ``toxicity`` is replaced.
    """

    @F.pandas_udf("score double, offending array<struct<sentence: string, score: double>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            sentences = model.sentence_odds(text or "") if model.weights else []
            harm = sum(np.logaddexp(0.0, [odds for _, odds in sentences])) if sentences else 0.0
            likely = [(s.strip(), 1 / (1 + float(np.exp(-odds)))) for s, odds in sentences if odds >= np.log(THRESHOLD / (1 - THRESHOLD))]
            rows.append((float(-np.expm1(-harm)), [{"sentence": s, "score": p} for s, p in likely]))
        return pd.DataFrame(rows, columns=["score", "offending"])

    return documents.withColumn("toxicity", score("text"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """The toxicity of every whole text of ``documents``, learned from the ``labels`` of those not held out."""
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    model = train_toxicity(documents, spark.read.parquet(f"{location}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.offending").alias("offending"),
    )
