"""Graph algorithms against plain-Python versions on small made-up graphs."""

from __future__ import annotations

import random
from collections import deque

import numpy as np

from jobwatch.operators import graph


def random_edges(seed, n=12, m=20):
    rnd = random.Random(seed)
    names = [f"J{i:02d}" for i in range(n)]
    return sorted({(rnd.choice(names), rnd.choice(names)) for _ in range(m)})


def bfs_closure(edges):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    out = {}
    for a in adj:
        seen, q = {}, deque([(c, 1) for c in adj[a]])
        while q:
            node, dist = q.popleft()
            if node in seen:
                continue
            seen[node] = dist
            q.extend((c, dist + 1) for c in adj.get(node, ()))
        out.update({(a, d): dist for d, dist in seen.items()})
    return out


def test_components(spark):
    edges = [("A", "B"), ("C", "B"), ("D", "E"), ("F", "F")]
    nodes = spark.createDataFrame([(x,) for x in "ABCDEFG"], "node string")
    got = {r.node: (r.group_id, r.group_size) for r in
           graph.connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2), "F": ("F", 1), "G": ("G", 1)}


def test_long_chain_is_one_group_after_few_rounds(spark, monkeypatch):
    names = [f"J{i:03d}" for i in range(300)]
    random.Random(2).shuffle(names)
    rounds = []
    cut = graph.cut
    monkeypatch.setattr(graph, "cut", lambda df: rounds.append(1) or cut(df))
    links = spark.createDataFrame([*zip(names, names[1:]), ("X", None), (None, "X"), ("Y", "Y"), (names[0], names[1])], "a string, b string")
    assert {tuple(r) for r in graph.linked_groups(links).collect()} == {(n, "J000") for n in names}
    assert len(rounds) < 15
    assert graph.linked_groups(links.limit(0)).count() == 0


def test_pagerank_matches_power_iteration(spark):
    edges = [e for e in random_edges(5, n=10, m=18)]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e})
    idx = {n: i for i, n in enumerate(nodes)}
    uniq = {(s, d) for s, d in edges if s != d}
    out = {n: [d for s, d in uniq if s == n] for n in nodes}
    n = len(nodes)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        nr = np.full(n, 0.15 / n + 0.85 * dangling / n)
        for v in nodes:
            for d in out[v]:
                nr[idx[d]] += 0.85 * r[idx[v]] / len(out[v])
        r = nr
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9 * max(1.0, r[idx[v]] * 1e3)


def test_rounds_send_no_table_through_the_driver(spark, monkeypatch):
    plans, cut = [], graph.cut
    monkeypatch.setattr(graph, "cut", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or cut(rows))
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c"), ("c", "d"), ("x", "y"), ("y", "x")], "src string, dst string")
    graph.longest_path_levels(edges)
    rounds = plans[3:]
    assert rounds and all("SortMergeJoin" in p and "Broadcast" not in p for p in rounds)
