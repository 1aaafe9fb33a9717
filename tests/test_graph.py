"""Graph analyses against brute-force versions on small graphs the tests build."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from ledgerscope import jobs
from ledgerscope.operators import graph as G
from ledgerscope.plans import graph as GP
from ledgerscope.sources import ledger as L


def _edges(spark, pairs, weights=None):
    if weights is None:
        return spark.createDataFrame(pairs, "src string, dst string")
    return spark.createDataFrame([(a, b, float(w)) for (a, b), w in zip(pairs, weights)], "src string, dst string, weight double")


def _random_graph(n_nodes, n_edges, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(n_nodes)]
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)]


def _brute_pagerank(pairs, weights, d=0.85):
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), x in zip(pairs, weights):
        w[idx[a], idx[b]] += x
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = s[out == 0].sum()
        contrib = (s[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        s = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, s))


def test_pagerank_matches_power_iteration_with_dangling_nodes(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("b", "e")] + _random_graph(12, 30, 1)
    pairs = [p for p in pairs if p[0] != p[1]]
    weights = [1 + (i % 3) for i in range(len(pairs))]
    got = {r.node: r.score for r in G.pagerank(_edges(spark, pairs, weights), tol=1e-13).collect()}
    want = _brute_pagerank(pairs, weights)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for node, score in want.items():
        assert got[node] == pytest.approx(score, rel=1e-8, abs=1e-12)


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("seed", [3, 4])
def test_components_match_union_find(spark, seed):
    # A long chain makes the label travel far; random edges add merges.
    pairs = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)] + _random_graph(60, 45, seed)
    labels = {r.node: r.component for r in G.connected_components(_edges(spark, pairs)).collect()}
    want = _brute_components(pairs)
    assert labels == {v: c for v, (c, _) in want.items()}


def _brute_hops(pairs, seeds, max_hops):
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    best, payers = {}, defaultdict(set)
    for s in seeds:
        seen = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            if seen[u] == max_hops:
                continue
            for v in adj[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        for v, h in seen.items():
            if h >= 1:
                payers[v].add(s)
                best[v] = min(best.get(v, h), h)
    return {v: (best[v], len(payers[v])) for v in best if v not in seeds}


def test_reachable_within_matches_breadth_first_search(spark):
    pairs = _random_graph(50, 90, 7)
    seeds = ["n001", "n002", "n010"]
    seed_df = spark.createDataFrame([(s,) for s in seeds], "seed string")
    reached = G.reachable_within(_edges(spark, pairs), seed_df, 3)
    from pyspark.sql import functions as F

    got = (
        reached.join(seed_df.withColumnRenamed("seed", "node"), "node", "left_anti")
        .groupBy("node")
        .agg(F.min("hop").alias("hop"), F.count_distinct("seed").alias("n"))
    )
    assert {r.node: (r.hop, r.n) for r in got.collect()} == _brute_hops(pairs, seeds, 3)


def test_scam_fund_flow_hops_on_made_up_transfers(spark, make_lines):
    # Made-up transfers: scam 0xs pays 0xa, which pays 0xb; a zero-value payment does not count.
    tx = make_lines(
        [
            "h1,,,,,0xs,0xa,5,1,,,1500000000,,,",
            "h2,,,,,0xa,0xb,3,1,,,1500000000,,,",
            "h3,,,,,0xb,0xc,0,1,,,1500000000,,,",
            "h4,,,,,0xS,0xd,7,1,,,1500000000,,,",
        ]
    )
    scams = L.clean_scams(make_lines(["1,,,,Scamming,,0xs,", "2,,,,Phishing,,0xS,"]))
    got = {r.address: (r.hop, r.n_paying_seeds) for r in GP.scam_fund_flow_hops(L.valid_transactions(tx), scams).collect()}
    assert got == {"0xa": (1, 1), "0xb": (2, 1), "0xd": (1, 1)}


def test_address_rank_on_landing_data_matches_power_iteration(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    edges = GP.weighted_transfer_edges(jobs._tx(spark, folder)).collect()
    want = _brute_pagerank([(e.src, e.dst) for e in edges], [e.weight for e in edges])
    got = {r.address: r.score for r in jobs.address_rank(spark, folder).collect()}
    assert got.keys() == want.keys()
    for node, score in want.items():
        assert got[node] == pytest.approx(score, rel=1e-6, abs=1e-10)


def test_components_on_landing_data(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    edges = GP.transfer_edges(jobs._tx(spark, folder)).collect()
    want = _brute_components([(e.src, e.dst) for e in edges if e.src != e.dst] + [(e.src, e.src) for e in edges])
    got = {r.address: (r.component_id, r.component_size) for r in jobs.transfer_graph_components(spark, folder).collect()}
    assert got == want


def test_components_keep_nodes_whose_only_edge_is_a_self_loop(spark):
    # Made-up edges: "solo" only ever pays itself.
    pairs = [("a", "b"), ("solo", "solo"), ("b", "c")]
    labels = {r.node: r.component for r in G.connected_components(_edges(spark, pairs)).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "solo": "solo"}


def test_a_long_chain_in_random_order_is_one_component(spark):
    import random

    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(8).shuffle(names)
    labels = G.connected_components(_edges(spark, list(zip(names, names[1:], strict=False)))).collect()
    assert len(labels) == 1000 and {r.component for r in labels} == {"n0000"}
