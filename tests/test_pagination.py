"""Pointer-doubling chains against a brute-force walk."""

import random

from crawlframe.operators.pagination import chain_endings, pagination_chains


def brute(seeds, nxt, bodies):
    out = {}
    for s in seeds:
        if s not in bodies:
            continue
        chain, u = [], s
        while u is not None and u in bodies and u not in chain:
            chain.append(u)
            u = nxt.get(u)
        out[s] = chain
    return out


def run(spark, seeds, nxt, bodies):
    seeds_df = spark.createDataFrame([(s,) for s in seeds], "url string")
    edges = spark.createDataFrame([(u, v) for u, v in nxt.items() if u in bodies], "url string, next_url string")
    bodies_df = spark.createDataFrame([(b,) for b in bodies], "url string")
    chains = pagination_chains(seeds_df, edges, bodies_df)
    got = {}
    for r in chains.collect():
        got.setdefault(r.seed, []).append((r.step, r.url))
    endings = {r.seed: r.ending for r in chain_endings(chains, edges, bodies_df).collect()}
    return {s: [u for _, u in sorted(v)] for s, v in got.items()}, endings


def test_small_cases(spark):
    got, endings = run(spark, ["a", "x"], {"a": "b", "b": "a", "x": "y", "y": "z"}, {"a", "b", "x", "y"})
    assert got == {"a": ["a", "b"], "x": ["x", "y"]}
    assert endings == {"a": "repeat", "x": "missing"}


def test_random_graphs_match_brute_force(spark):
    rng = random.Random(7)
    nodes = [f"p{i}" for i in range(120)]
    nxt = {u: rng.choice(nodes) for u in nodes if rng.random() < 0.9}
    for i in range(40):
        nxt[f"p{i}"] = f"p{i + 1}"
    bodies = {u for u in nodes if rng.random() < 0.95} | {f"p{i}" for i in range(41)}
    seeds = ["p0"] + rng.sample(nodes, 15)
    got, endings = run(spark, seeds, nxt, bodies)
    want = brute(seeds, nxt, bodies)
    assert got == want
    for s, chain in want.items():
        last = chain[-1]
        succ = nxt.get(last)
        expected = "end" if succ is None else ("missing" if succ not in bodies else "repeat")
        assert endings[s] == expected
