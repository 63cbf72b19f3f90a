"""Finding many keywords at once against testing each of them."""

import random

from pyspark.sql import functions as F

from crawlframe.operators.keywords import join_by_keyword
from tests.test_plans import plan_text

WORDS = ["plombier", "plomb", "bier", "é", "ié", "zürich", "a", "ab", "%20", "日本"]


def test_join_by_keyword_equals_testing_each(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice([*WORDS, "x", "/", "b"]) for _ in range(rng.randrange(6))) for _ in range(200)] + ["", None]
    rows = spark.createDataFrame([(i, i % 3, t) for i, t in enumerate(texts)], "id int, site_id int, text string")
    asked = [(k, k % 3, w) for k, w in enumerate([*WORDS, *WORDS, "nowhere", "", None])]
    questions = spark.createDataFrame(asked, "run_id int, site_id int, keyword string")
    hit = F.col("keyword").isNull() | (F.col("keyword") == "") | F.col("text").contains(F.col("keyword"))
    joined = join_by_keyword(rows, F.array("text"), questions, ["site_id"])
    assert "ArrowEvalPython" in plan_text(joined)
    got = sorted((r.id, r.run_id) for r in joined.where(hit).collect())
    want = sorted((i, k) for i, t in enumerate(texts) for k, site, w in asked if site == i % 3 and (not w or (t is not None and w in t)))
    assert got == want
    # Pairs without a match are not even made.
    assert joined.count() == len(want)


def test_few_keywords_need_no_python(spark):
    rows = spark.createDataFrame([(1, "ab")], "site_id int, text string")
    questions = spark.createDataFrame([(1, "a"), (1, "c")], "site_id int, keyword string")
    joined = join_by_keyword(rows, F.array("text"), questions, ["site_id"])
    assert "ArrowEvalPython" not in plan_text(joined) and joined.where(F.col("text").contains(F.col("keyword"))).count() == 1
