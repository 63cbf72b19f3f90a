"""Each operator against a plain version of itself on small made-up tables with nulls, ties and repeated rows."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlframe.llm import decontamination as D
from crawlframe.llm import licence_scan as L
from crawlframe.llm import line_dedup, quote_threads, repeated_bytes, shard_packing, simhash_dedup, source_mixing, toxicity, vector_search
from crawlframe.session import checkpoint

DOCUMENT = "doc_id long, text string, source string, shard string, size long"
WORDS = "stone river paper light window garden copper morning signal harbour winter engine".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def documents(spark, texts, start=0):
    """Made-up documents, with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(start + i, t, "ab"[i % 2], "old", -1) for i, t in enumerate(texts)], DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, equal texts and a row that is there twice."""
    long = prose(1, 3000)
    rows = [(1, None, "a", None, None), (2, "", None, "x", 1), (3, long, "a", "x", 1), (4, long, "b", "x", 1),
            (5, "one", "b", "x", 1), (5, "one", "b", "x", 1), (None, prose(2, 40), None, "x", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT)


def test_simhash_links_all_fingerprints_within_two_bits(spark):
    pick = random.Random(3)
    base = [pick.getrandbits(63) for _ in range(6)]
    values = {b ^ sum(1 << i for i in pick.sample(range(63), pick.randrange(4))) for b in base for _ in range(8)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    parent = {v: v for v in values}

    def root(v):
        return v if parent[v] == v else root(parent[v])

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    linked = simhash_dedup.connected_components(simhash_dedup.fingerprint_links(prints, 2))
    assert {r.node: r.component for r in linked.collect()} == {v: root(v) for v in values if root(v) != v}


def test_near_duplicates_keep_one_row_of_each_group(spark, odd):
    groups = {r.doc_id: r.component_id for r in simhash_dedup.near_duplicate_groups(odd).collect()}
    assert groups[4] == 3 and groups[2] == 1 and groups[5] == 5
    kept = simhash_dedup.without_near_duplicates(odd)
    assert kept.columns == odd.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "None"]


def test_shards_hold_whole_groups_and_near_equal_bytes(spark, odd):
    table = documents(spark, [prose(i // 3, 5 + i % 97 // 3) for i in range(900)])
    placed = shard_packing.assign_shards(table, 4)
    sizes = [r.b for r in placed.groupBy("shard").agg(F.sum(F.octet_length("text") + 1).alias("b")).collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 0.02 * sum(sizes)
    assert placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert shard_packing.assign_shards(odd, 4).count() == odd.count()
    assert shard_packing.assign_shards(odd.limit(0), 4).count() == 0


def test_best_fit_takes_the_tightest_shard():
    assert shard_packing.pack_best_fit({6: 1, 5: 1, 4: 1, 3: 1}, 10, 2) == [(6, 0, 1, 0), (5, 0, 1, 1), (4, 0, 1, 0), (3, 0, 1, 1)]
    assert shard_packing.pack_best_fit({6: 3}, 10, 2) is None


def test_mix_meets_its_targets_and_repeats(spark, odd):
    table = documents(spark, [prose(i, 20 + i % 30) for i in range(600)])
    mixed = source_mixing.mix_sources(table)
    rows = mixed.groupBy("document.source", "source_size", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert {r.source: r.target / r.source_size for r in rows} == pytest.approx({"a": 2.0, "b": 1.0}, rel=0.05)
    assert all(abs(r.taken - r.target) <= 50 and r.most <= 2 for r in rows)
    assert sorted(map(tuple, mixed.select("document.doc_id", "copies").collect())) == sorted(map(tuple, source_mixing.mix_sources(table).select("document.doc_id", "copies").collect()))
    assert source_mixing.mix_sources(odd).count() == odd.count() and source_mixing.mix_sources(odd.limit(0)).count() == 0


def test_toxicity_is_learned_from_document_labels_and_points_to_the_sentence(spark, odd):
    texts = [". ".join([prose(i, 6), f"you {'nasty' if i % 4 == 0 else 'kind'} person", prose(-i - 1, 6)]) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    table = documents(spark, texts)
    model = toxicity.train_toxicity(table, labels)
    scored = toxicity.score_toxicity(table, model).where(toxicity.is_held_out()).collect()
    assert all((r.toxicity.score >= 0.7) == (r.doc_id % 4 == 0) for r in scored)
    assert all("nasty" in s.sentence for r in scored for s in r.toxicity.offending)
    assert all(0 <= r.toxicity.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    assert toxicity.train_toxicity(table, labels.limit(0)).weights == {}


def test_masks_survive_two_replaced_words():
    for lost in combinations(range(D.WINDOW), 2):
        assert any(not {at + i for i in mask} & set(lost) for mask in D.MASKS for at in range(D.WINDOW - mask[-1]))


def test_leaks_are_found_despite_replaced_words(spark, odd):
    item = prose(5, 20).split()
    changed = item[:6] + ["other"] + item[7:13] + ["word"] + item[14:]
    table = documents(spark, [prose(8, 50), prose(9, 30) + " " + " ".join(item).upper() + ". end", " ".join(changed), " ".join(item[:8])])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (1, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in D.leaked_passages(table, benchmark).collect()}
    assert found == {(1, 1, 30, 20), (2, 1, 0, 18)}
    assert sorted(r.doc_id for r in D.without_leaks(table, benchmark).collect()) == [0, 3]
    assert D.without_leaks(odd, benchmark).count() == odd.count()


def test_licences_equal_a_plain_phrase_search(spark, odd):
    texts = ["Released under the MIT License. mit license", "GNU General Public License, version 3", "apache-license Apache licenses", "license mit", "über MIT-License"]
    found = {r.doc_id: r for r in L.scan_licences(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = sorted((p, phrase) for phrase in L.BASE_PHRASES for p in range(len(words)) if words[p : p + len(phrase.split())] == phrase.split())
        assert found[i].n_words == len(words)
        assert sorted((p.start, p.phrase) for p in found[i].places if p.phrase in L.BASE_PHRASES) == places
    assert L.scan_licences(odd).where("size(places) > 0").count() == 0


def test_replies_follow_their_quotes(spark):
    rows = [(1, 0, "a", "Hello there\n\nSecond part"), (1, 1, "b", "Yes\n> second  PART"), (1, 2, "a", "Fine\n> Yes\n> > second part"),
            (1, 3, "b", "Other\n> hello there"), (2, 0, "a", "> Yes\nalone"), (2, None, "a", None), (None, 1, None, "> Yes")]
    out = quote_threads.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.turn, r.reply_to, r.depth, r.text) for r in out if r.conv_id == 1} == {
        (0, None, 0, "Hello there\n\nSecond part"), (1, 0, 1, "Yes"), (2, 1, 2, "Fine"), (3, 0, 1, "Other")}
    assert len(out) == len(rows) and all(r.reply_to is None for r in out if r.conv_id != 1)


@pytest.mark.parametrize("least", [2, 3, 5])
def test_repeated_line_runs_equal_a_plain_search(spark, odd, least):
    pick = random.Random(least)
    texts = ["\n".join(pick.choice("abcd") for _ in range(pick.randrange(1, 25))) for _ in range(25)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for p in range(len(lines) - least + 1):
            run = tuple(lines[p : p + least])
            gone |= set(range(p, p + least)) if run in seen else set()
            seen.add(run)
        expected[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts), least).collect()} == expected
    assert [r.doc_id for r in line_dedup.without_repeated_lines(odd).where("n_removed > 0").collect()] == [4]


@pytest.mark.parametrize("least", [3, 5])
def test_few_repeated_lines_with_many_words_go_too(spark, least):
    pick = random.Random(least)
    texts = ["\n".join(pick.choice(["a", "b c", "d e f", "g h i j k l", "m", "天地玄黃 宇宙"]) for _ in range(pick.randrange(1, 9))) for _ in range(30)]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        lines, gone = text.split("\n"), set()
        for p, n in ((p, n) for p in range(len(lines)) for n in range(1, min(least, len(lines) - p) + 1)):
            run = tuple(lines[p : p + n])
            if n == least or sum(6 if "天" in line else len(line.split()) for line in run) >= 6:
                gone |= set(range(p, p + n)) if run in seen else set()
                seen.add(run)
        expected[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts), least, 6).collect()} == expected
    passage = prose(1, 60)
    kept = line_dedup.without_repeated_lines(documents(spark, [passage, passage, "short", "short"])).collect()
    assert {r.doc_id: r.text for r in kept} == {0: passage, 1: "", 2: "short", 3: "short"}


def test_top_k_equals_a_full_comparison(spark):
    pick = np.random.default_rng(0)
    rows = [(i, [float(x) for x in pick.normal(0, 0.3, 8)]) for i in range(200)]
    rows += [(200 + i, rows[20][1]) for i in range(40)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", vector_search.whole_numbers().alias("exact"))
    exact = {r.vec_id: np.array(r.exact) for r in vectors.where("exact is not null").collect()}
    assert sorted(exact) == [*range(240), 303]
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    got = {}
    for r in vector_search.top_k(vectors, queries, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 240, 20):
        scores = sorted(((-int(exact[q] @ v), i) for i, v in exact.items() if i != q and len(v) == 8))
        assert got[q] == [(i, -s) for s, i in scores[:5]]


def test_repeated_bytes_equal_a_plain_search(spark, odd):
    shared = prose(7, 60)
    texts = [prose(1, 40) + shared, shared[:150] + prose(2, 50), "ab" * 200, prose(3, 20), shared, prose(4, 30) + shared[40:139], "ü" * 90 + shared[10:200], ""]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = True
            seen.add(data[p : p + 100])
        expected[i] = (len(data), int(gone.sum()))
    out = repeated_bytes.without_repeated_bytes(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed) for r in out} == expected
    removed = {r.doc_id: r.n_removed for r in repeated_bytes.without_repeated_bytes(odd).where("doc_id in (3, 4, 5)").collect()}
    assert removed[4] > 0 and removed[3] == removed[5] == 0


def test_each_content_is_compared_once_however_full_the_bitmap(spark, monkeypatch):
    shared, stored = prose(7, 60), []

    def recorded(table):
        stored.append(checkpoint(table))
        return stored[-1]

    monkeypatch.setattr(repeated_bytes, "_bitmap", lambda *_: np.full(1 << 24, 255, np.uint8))
    monkeypatch.setattr(repeated_bytes, "checkpoint", recorded)
    texts = [prose(100 + i, 20) + shared + prose(200 + i, 20) for i in range(20)]
    out = {r.doc_id: r.n_removed for r in repeated_bytes.without_repeated_bytes(documents(spark, texts)).collect()}
    assert out[0] == 0 and all(out[i] >= len(shared) for i in range(1, 20))
    pieces = next(table for table in stored if "bytes" in table.columns)
    assert 0 < pieces.count() == pieces.select("anchor", "bytes").distinct().count()


def test_a_text_has_the_same_segments_in_any_batch():
    texts = [prose(i, n).encode() for i, n in enumerate([9000, 3, 0, 30000, 12, 20000, 500, 0, 1])]

    def found(batch):
        data, offsets = np.frombuffer(b"".join(batch), np.uint8), np.cumsum([0, *map(len, batch)])
        out = [[] for _ in batch]
        for text, first, *rest in repeated_bytes.segments(data, offsets):
            for t, *row in zip(text, first - offsets[text], *rest):
                out[t].append(tuple(int(x) for x in row))
        return out

    together = found(texts)
    assert together == [found([text])[0] for text in texts]
    for text, rows in zip(texts, together):
        assert [w for first, count, *_ in rows for w in range(first, first + count)] == list(range(len(text) - 99))
