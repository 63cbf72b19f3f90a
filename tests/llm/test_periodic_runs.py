import random

import numpy as np

from crawlframe.llm.periodic_runs import common_lengths, find_runs, mirrored, periodic_runs, recompress, run_report


def plain_runs(words):
    """Every period walked through the whole text."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                runs.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.randrange(rng.choice([1, 2, 3, 5, 50])) for _ in range(rng.randint(0, 90))]
            for _ in range(rng.randint(0, 3)):
                if words:
                    at = rng.randrange(len(words))
                    words[at : at + rng.randint(1, 9)] *= rng.randint(1, 6)
            texts.append(words)
        found = find_runs([np.array(words, np.int64) for words in texts])
        assert [sorted(map(tuple, runs.tolist())) for runs in found] == [plain_runs(words) for words in texts]


def test_common_lengths_both_ways():
    rng = np.random.default_rng(4)
    text = np.concatenate(([9], np.tile(rng.integers(0, 3, 40), 3), rng.integers(0, 2, 80), [8]))
    layers = recompress(text)
    one, other = rng.integers(1, len(text) - 1, (2, 2000))
    one, other = one[one != other], other[one != other]

    def length(a, b, step):
        n = 0
        while text[a] == text[b]:
            n, a, b = n + 1, a + step, b + step
        return n

    assert common_lengths(layers, one, other).tolist() == [length(a, b, 1) for a, b in zip(one, other)]
    back = common_lengths(mirrored(layers), len(text) - 1 - one, len(text) - 1 - other)
    assert back.tolist() == [length(a, b, -1) for a, b in zip(one, other)]


def test_rows_and_collapsed_texts(spark):
    loop = "x " + "a b c " * 5
    rows = [(1, loop + "y"), (1, loop + "y"), (2, None), (3, " \t\n"), (4, "so be  it"), (None, "w " * 20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "runs").select("runs", "text")
    assert periodic_runs(documents).columns == ["text", "runs", "collapsed"]
    found = [(r.text, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(documents).collect()]
    assert found == [
        (loop + "y", [(1, 15, 3)], "x a b c y"), (loop + "y", [(1, 15, 3)], "x a b c y"), (None, [], ""), (" \t\n", [], ""),
        ("so be  it", [], "so be it"), ("w " * 20_000, [(0, 20_000, 1)], "w"),
    ]
    report = run_report(documents.withColumnRenamed("runs", "doc_id")).collect()
    assert [tuple(r)[1:6] for r in report[:3]] == [(1, 1, 15, 3, 5000)] * 2 + [(0, None, None, None, None)]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
