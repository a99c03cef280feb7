"""Measures of the station graph taken from its lists, where pairs or triples of stations are too many to build."""

import pytest

from logweave.operators import graph, metromap

LONG = 2100


def log_of(spark, lists):
    return spark.createDataFrame([(i, " ".join(ids)) for i, ids in enumerate(lists)], "id bigint, trace_ids string")


@pytest.fixture(scope="module")
def long_log(spark):
    """One long list, a repeat of part of it in another order, and a tail station ``z``."""
    ids = [f"{i:014x}" for i in range(LONG)]
    return log_of(spark, [ids, ids[9::-1], [ids[5], "z"]])


def values(df, name):
    return {r["trace_id"]: r[name] for r in df.collect()}


def test_bridges_need_few_edges(spark, long_log):
    edges = metromap.block_edges(long_log)
    assert edges.count() < 2 * LONG + 20
    small = log_of(spark, ["abcd", "de", "efg", "gh", "gi"])
    edges, clusters = metromap.block_edges(small), graph.station_clusters(metromap.cluster_edges(small))
    found = values(graph.bridge_stations(edges, clusters, graph.station_hops(edges, clusters)), "n_parts")
    assert found == {"d": 2, "e": 2, "g": 3}


def test_pairs_travel_once_per_station(long_log):
    """Pairs are dealt by their first station, with its partners in one row."""
    plan = metromap.cooccurrence_edges(long_log)._jdf.queryExecution().optimizedPlan().toString()
    assert "_partners" in plan


def test_anomalies_count_each_neighbour_once(long_log):
    found = values(graph.station_anomalies(metromap.cooccurrence_edges(long_log)), "degree")
    assert found[f"{5:014x}"] == LONG and found[f"{0:014x}"] == LONG - 1 and found["z"] == 1
