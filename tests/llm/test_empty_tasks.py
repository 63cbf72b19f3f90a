"""Tables spread over more tasks than they have rows."""

import pytest
from pyspark.sql import functions as F

from crawlframe.llm import decontamination, repeated_bytes, toxicity


@pytest.fixture(scope="module")
def few(spark):
    """Made-up documents, most tasks without any."""
    texts = ["you awful fool " * 3, "a calm and quiet morning", "awful fool again", "the garden in the morning"] * 4
    rows = spark.createDataFrame([(i, text, i % 2 == 0) for i, text in enumerate(texts)], "doc_id long, text string, toxic boolean")
    return rows.repartition(40, "doc_id")


def test_toxicity_learns_and_scores(few):
    model = toxicity.train_toxicity(few.drop("toxic"), few.select("doc_id", F.col("toxic").cast("int").alias("toxic")))
    scores = {r.text: r.toxicity.score for r in toxicity.score_toxicity(few, model).collect()}
    assert min(v for k, v in scores.items() if "fool" in k) > 0.7 > max(v for k, v in scores.items() if "fool" not in k)


def test_leaks_and_repeated_bytes(few):
    items = few.select(F.col("doc_id").alias("item_id"), "text").limit(1)
    assert decontamination.without_leaks(few, items).count() <= 16
    assert repeated_bytes.without_repeated_bytes(few).count() == 16
