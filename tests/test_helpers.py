"""Hot-key helpers give the same answers as the plain single-task forms."""

import random

import pytest
from pyspark.sql import functions as F

from logweave.functions.pairs import pairs_within_groups


def _rows(n, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 20)}"
        minute = rnd.randint(0, 30)
        at = None if rnd.random() < 0.05 else f"2026-01-01T10:{minute:02d}:{rnd.randint(0, 59):02d}"
        out.append((key, at, i, rnd.choice(["a", "b", None])))
    return out


def test_grid_pairs_match_self_join(spark):
    rnd = random.Random(3)
    members = {(g, m) for g, m in ((rnd.choice(["hot", "hot", "a", "b"]), rnd.randint(0, 400)) for _ in range(1500))}
    df = spark.createDataFrame(sorted(members), "g string, m long")
    got = pairs_within_groups(df, "g", "m", cell_rows=16)
    a, b = df.alias("a"), df.alias("b")
    want = a.join(b, (F.col("a.g") == F.col("b.g")) & (F.col("a.m") < F.col("b.m"))).select(
        F.col("a.g").alias("g"), F.col("a.m").alias("src"), F.col("b.m").alias("dst")
    )
    got_rows = got.collect()
    assert len(got_rows) == len(set(got_rows))
    assert sorted(got_rows) == sorted(want.collect())


def test_components_match_union_find(spark):
    from logweave.operators.graph import connected_components

    rnd = random.Random(11)
    nodes = [f"n{i:04d}" for i in range(600)]
    edges = set()
    # Long shuffled chains, so labels must travel far, plus random extra links.
    for start in range(0, 600, 150):
        chain = nodes[start:start + 150]
        rnd.shuffle(chain)
        edges.update(zip(chain, chain[1:]))
    for _ in range(40):
        a, b = rnd.sample(nodes[:300], 2)
        edges.add((a, b))
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(group) for group in members.values() for n in group}
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == want


def test_betweenness_matches_brandes(spark):
    from collections import deque

    from logweave.operators.graph import station_betweenness

    rnd = random.Random(5)
    nodes = [f"v{i:02d}" for i in range(40)]
    edges = {tuple(sorted(rnd.sample(nodes[:25], 2))) for _ in range(60)}
    edges |= {(nodes[i], nodes[i + 1]) for i in range(25, 39)}
    adj = {n: set() for n in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    score = {n: 0.0 for n in nodes if adj[n]}
    for s in score:
        order, preds, sigma, dist = [], {v: [] for v in score}, dict.fromkeys(score, 0.0), dict.fromkeys(score, -1)
        sigma[s], dist[s] = 1.0, 0
        queue = deque([s])
        while queue:
            v = queue.popleft()
            order.append(v)
            for w in adj[v]:
                if dist[w] < 0:
                    dist[w] = dist[v] + 1
                    queue.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = dict.fromkeys(score, 0.0)
        for w in reversed(order):
            for v in preds[w]:
                delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
            if w != s:
                score[w] += delta[w]
    want = {n: v / 2 for n, v in score.items()}
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r["trace_id"]: r["betweenness"] for r in station_betweenness(df).collect()}
    assert got.keys() == want.keys()
    for n in want:
        assert abs(got[n] - want[n]) < 1e-9, n


@pytest.mark.parametrize("seed", [9, 21, 33])
def test_articulation_points_match_removal(spark, seed):
    from logweave.operators.graph import bridge_stations, station_clusters, station_hops

    rnd = random.Random(seed)
    nodes = [f"n{i:02d}" for i in range(45)]
    edges = set()
    # Dense blocks joined in a chain and a tree of pendant paths, so cut nodes exist.
    for base in (0, 8, 16):
        block = nodes[base:base + 8]
        edges |= {tuple(sorted(rnd.sample(block, 2))) for _ in range(14)}
        edges |= {(block[i], block[i + 1]) for i in range(7)}
    edges |= {("n07", "n08"), ("n15", "n16")}
    for i in range(24, 44):
        edges.add(tuple(sorted((nodes[i + 1], nodes[rnd.randint(20, i)]))))
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)

    def parts_without(v):
        seen, parts = {v}, 0
        for start in adj[v]:
            if start in seen:
                continue
            parts += 1
            stack = [start]
            seen.add(start)
            while stack:
                x = stack.pop()
                for y in adj[x]:
                    if y not in seen:
                        seen.add(y)
                        stack.append(y)
        return parts

    want = {v: parts_without(v) for v in adj if parts_without(v) >= 2}
    assert want
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    clusters = station_clusters(df)
    got = {r["trace_id"]: r["n_parts"] for r in bridge_stations(df, clusters, station_hops(df, clusters)).collect()}
    assert got == want
