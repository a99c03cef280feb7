"""Shortest chains between entities against a plain breadth-first search."""

import hashlib
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from logweave.operators.connections import trace_connections, watched_connections
from logweave.operators.ingest import build_log_table


def neighbours_of(lists):
    near = defaultdict(set)
    for text in lists:
        members = set((text or "").split(" ")) - {""}
        for x in members:
            near[x] |= members - {x}
    return near


def distances(near, start):
    found, queue = {start: 0}, deque([start])
    while queue:
        at = queue.popleft()
        for x in near[at]:
            if x not in found:
                found[x] = found[at] + 1
                queue.append(x)
    return found


def check(rows, lists, chosen):
    near = neighbours_of(lists)
    wanted = {(a, b): d for a in chosen if a in near for b, d in distances(near, a).items() if b in chosen and a < b}
    assert {(a, b): hops for a, b, hops, _ in rows} == wanted and len(rows) == len(wanted)
    for a, b, hops, path in rows:
        assert len(path) == hops + 1 and (path[0], path[-1]) == (a, b)
        assert all(y in near[x] for x, y in zip(path, path[1:]))


def test_chains_of_every_length(spark):
    chain = [f"c{i:02}" for i in range(14)]
    lists = [f"{a} {b}" for a, b in zip(chain, chain[1:])] + ["c13 hub hub x1", "hub x2 x3", "hub  x4 ", "x4 y", "alone", "", None, "p q", "q r s", "r t"]
    chosen = ["c00", "c01", "c05", "c13", "x2", "x3", "y", "alone", "p", "t", "unseen"]
    log = spark.createDataFrame([(t,) for t in lists * 2], "trace_ids string")
    found = trace_connections(log, spark.createDataFrame([(c,) for c in chosen], "trace_id string")).select("a", "b", "hops", "path")
    check([tuple(r) for r in found.collect()], lists, chosen)
    assert trace_connections(log.limit(0), spark.createDataFrame([("p",)], "trace_id string")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_watched_names_of_a_log(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    raw, watch = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("log_entries", "watch_identifiers"))
    log = build_log_table(raw).select("trace_ids").persist()
    found = [tuple(r) for r in watched_connections(log, watch).collect()]
    assert found and all(a.encode() < b.encode() for a, b, _, _ in found)
    ids = {r.identifier: hashlib.md5(r.identifier.encode()).hexdigest()[:14] for r in watch.collect() if r.identifier is not None}
    turned = [(ids[a], ids[b], hops, path) if ids[a] < ids[b] else (ids[b], ids[a], hops, path[::-1]) for a, b, hops, path in found]
    check(turned, [r.trace_ids for r in log.collect()], set(ids.values()))


def test_each_entry_is_built_once(spark):
    built = spark.sparkContext.accumulator(0)

    def listed(text):
        built.add(1)
        return text

    lists = ["a b", "b c", "c", ""]
    log = spark.createDataFrame([(t,) for t in lists], "text string").select(F.udf(listed, "string")("text").alias("trace_ids"))
    chosen = spark.createDataFrame([("a",), ("c",)], "trace_id string")
    assert [tuple(r) for r in trace_connections(log, chosen).select("a", "b", "hops").collect()] == [("a", "c", 2)]
    assert built.value == len(lists)
