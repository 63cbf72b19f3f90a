import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlframe.llm.token_alignment import Aligner, token_alignment, tokenizer_links

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="needs the tokenizers of TOKENIZER_DIR")

TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "\n", "a\n b", "a \n b", "a  b", "lost ▁ here", "é ẞ𝄞x y\t\tz", "It's l'arbre, isn't it?!",
    "<|endoftext|> <s> </s> <0x41> <unk>", "a b 　c", "x\x00y \x1c z", "日本 語です 漢字", "é ́a", "ab \r\n cd\r\n",
    "👩‍👩‍👧 ok 👍🏽", "﻿a b", "one two\nthree. Four", "one two\nthree. Four", "the the the", "snake_case.x2 = f(a_b)", "q" * 3_000,
]


def plain_groups(aligner, text):
    """Both token lists walked side by side over the whole text."""
    if not text:
        return []
    whole = (" " + text).encode()
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if b"".join(aligner.bytes_a[i] for i in a) != whole or b"".join(aligner.bytes_b[i] for i in b) != whole:
        return []
    groups, at_a, at_b, i, j, group = [], 0, 0, 0, 0, ([], [])
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            group[0].append(a[i])
            at_a, i = at_a + len(aligner.bytes_a[a[i]]), i + 1
        else:
            group[1].append(b[j])
            at_b, j = at_b + len(aligner.bytes_b[b[j]]), j + 1
        if at_a == at_b:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_a_plain_walk(spark, tmp_path):
    aligner = Aligner(*FILES)
    groups = [plain_groups(aligner, text) for text in TEXTS]
    links = [[(a, b) for first, second in text for a in first for b in second] for text in groups]
    held = Counter(pair for text in links for pair in set(text))
    best = {}
    for (a, _), count in held.items():
        best[a] = max(best.get(a, 0), count)
    expected = []
    for i, (text, pairs) in enumerate(zip(groups, links)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in text)
        expected.append((
            i, sum(len(a) for a, _ in text), sum(len(b) for _, b in text), len(text), len(pairs), sum(held[p] == best[p[0]] for p in pairs),
            sum(held[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if text else "",
        ))
    assert sum(1 for row in expected if not row[1]) == 3  # null, empty, and the one with a sign that a tokenizer takes for a space
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(5)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    found = tokenizer_links(spark, str(tmp_path), os.path.dirname(FILES[0])).collect()
    assert sorted(map(tuple, found)) == expected


def test_repeated_ids_and_no_rows(spark):
    documents = spark.createDataFrame([("x", "a b"), ("x", "a b"), (None, "a b")], "doc_id string, text string").withColumn("row", F.lit(1))
    found = token_alignment(documents, *FILES).collect()
    assert sorted(r.doc_id or "" for r in found) == ["", "x", "x"] and {r.count_sum for r in found} == {6}
    assert token_alignment(documents.limit(0), *FILES).count() == 0

