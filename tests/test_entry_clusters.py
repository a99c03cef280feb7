"""Entry clusters are found among the tokens, whatever the number of entries that hold them."""

from logweave.operators import graph


def test_entries_of_a_common_token_add_no_links(spark, monkeypatch):
    searched, components = [], graph.connected_components

    def noted(links):
        searched.append(links.count())
        return components(links)

    monkeypatch.setattr(graph, "connected_components", noted)
    rows = [(i, t) for i in range(10, 60) for t in ("b", "a", "a")] + [(5, "b"), (5, "c"), (3, "d"), (4, "d"), (9, "e")]
    found = graph.entry_clusters(spark.createDataFrame(rows, "log_id bigint, trace_id string")).collect()
    assert {r["log_id"]: (r["cluster_id"], r["n_entries"]) for r in found} == {i: (5, 51) for i in (5, *range(10, 60))} | {3: (3, 2), 4: (3, 2), 9: (9, 1)}
    assert searched == [2]
