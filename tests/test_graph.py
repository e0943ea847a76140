"""Friend graph jobs against brute-force computations on the same edges."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from revlens.operators import graph
from revlens.sources import tables


def _python_graph(reviewers):
    rows = reviewers.select("user_id", "friends").collect()
    nodes = {r.user_id for r in rows if r.user_id is not None}
    adj = defaultdict(set)
    for r in rows:
        for item in (r.friends or "").split(","):
            f = item.strip()
            if f and f != "None" and f != r.user_id and f in nodes:
                adj[r.user_id].add(f)
                adj[f].add(r.user_id)
    return nodes, adj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    reviewers = tables.load(spark, sf001, "reviewers")
    nodes, adj = _python_graph(reviewers)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in adj.items():
        for v in vs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.user_id: (r.component, r.component_size)
           for r in graph.friend_graph_components(reviewers).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    n = 40
    ids = [f"u{i:03d}" for i in range(n)]
    rows = [(ids[i], ids[i + 1] if i + 1 < n else "None") for i in range(n)] + [("z", "None")]
    df = spark.createDataFrame(rows, "user_id string, friends string")
    got = {r.user_id: (r.component, r.component_size) for r in graph.friend_graph_components(df).collect()}
    assert all(got[i] == ("u000", n) for i in ids) and got["z"] == ("z", 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_rank_matches_power_iteration(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    reviewers = tables.load(spark, sf001, "reviewers")
    nodes, adj = _python_graph(reviewers)
    order = sorted(nodes)
    index = {u: i for i, u in enumerate(order)}
    n = len(order)
    rank = np.full(n, 1.0 / n)
    deg = np.array([len(adj[u]) for u in order], dtype=float)
    for _ in range(1000):
        dangling = rank[deg == 0].sum()
        share = np.where(deg > 0, rank / np.maximum(deg, 1), 0.0)
        incoming = np.zeros(n)
        for u, vs in adj.items():
            for v in vs:
                incoming[index[v]] += share[index[u]]
        new = 0.15 / n + 0.85 * (incoming + dangling / n)
        done = np.max(np.abs(new - rank)) < 1e-15
        rank = new
        if done:
            break
    got = {r.user_id: r["rank"] for r in graph.reviewer_influence_rank(reviewers).collect()}
    assert set(got) == set(order)
    worst = max(abs(got[u] - rank[index[u]]) / rank[index[u]] for u in order)
    assert worst < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_influence_rank_of_a_star_settles_in_few_rounds(spark):
    nodes = spark.range(52)  # the last one has no links
    spokes = spark.range(1, 51)
    edges = spokes.selectExpr("0L AS src", "id AS dst").union(spokes.selectExpr("id AS src", "0L AS dst"))
    got = {r.id: r["rank"] for r in graph.influence_rank(nodes, edges, max_rounds=25).collect()}
    alone = 0.15 / (52 - 0.85)
    hub = (alone + 0.85 * 50 * alone) / (1 - 0.85 ** 2)
    assert got == pytest.approx({0: hub, 51: alone} | {i: alone + 0.85 * hub / 50 for i in range(1, 51)}, rel=1e-3)
