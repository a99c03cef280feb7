"""The ten-line metromap: stations, segments and the station graph's measures."""

import pytest

from logweave.operators import graph, metromap

# Station letters and the trace ids they stand for.
STATIONS = {
    "A": "03951b21d95b3a",
    "B": "7d99009ec76167",
    "C": "881b35c825cfef",
    "D": "046ffc14874a96",
    "E": "843a36d3028503",
    "F": "c3736083f514d9",
    "G": "2329edd4ec5a22",
    "H": "fcb338a9e961f7",
    "I": "d274b4f22ada77",
    "J": "6d84c4164522d2",
    "K": "edcee1d5463a87",
}
LINES = ["AB", "ABC", "AC", "DE", "DFGH", "DFIHJKG", "DFHG", "DFHJG", "DFHJKG", "DFHJKGI"]

# Per station: lines on it, degree, triangles, cluster letter, role, PageRank after ten rounds.
EXPECTED = {
    "A": (3, 2, 1, "A", "core", 0.090909),
    "B": (2, 2, 1, "A", "regular", 0.090909),
    "C": (2, 2, 1, "A", "regular", 0.090909),
    "D": (7, 7, 15, "D", "core", 0.119661),
    "E": (1, 1, 0, "D", "peripheral", 0.028169),
    "F": (6, 6, 15, "D", "core", 0.096574),
    "G": (6, 6, 15, "D", "core", 0.096574),
    "H": (6, 6, 15, "D", "core", 0.096574),
    "I": (2, 6, 15, "D", "peripheral", 0.096574),
    "J": (4, 6, 15, "D", "regular", 0.096574),
    "K": (3, 6, 15, "D", "regular", 0.096574),
}
LETTER = {v: k for k, v in STATIONS.items()}


@pytest.fixture(scope="module")
def log(spark):
    rows = [(i + 1, " ".join(STATIONS[c] for c in line)) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "id bigint, trace_ids string")


@pytest.fixture(scope="module")
def edges(log):
    return metromap.cooccurrence_edges(log).cache()


def by_letter(df, value):
    return {LETTER[r["trace_id"]]: r[value] for r in df.collect()}


def test_lines_are_numbered_in_byte_order(log):
    lines = [r["trace_ids"] for r in metromap.metro_lines_all(log).orderBy("line_no").collect()]
    assert lines == sorted(" ".join(STATIONS[c] for c in line) for line in LINES)


def test_stops_and_segments(log):
    lines = metromap.metro_lines_all(log)
    assert metromap.metro_stops(lines).count() == 42
    segments = metromap.metro_segments(lines)
    assert segments.count() == 32
    assert segments.select("src", "dst").distinct().count() == 16


def test_line_density(log):
    density = metromap.line_density(metromap.metro_lines_all(log)).collect()
    got = {"".join(sorted(LETTER[r["src"]] + LETTER[r["dst"]])): r["n_lines"] for r in density}
    assert len(got) == 15
    assert got["DF"] == 6 and got["FH"] == 4 and got["HJ"] == 4
    assert got["GK"] == 3 and got["JK"] == 3 and got["AB"] == 2 and got["GH"] == 2
    assert sorted(v for v in got.values() if v == 1) == [1] * 8


def test_cooccurrence_edges(edges):
    rows = edges.collect()
    assert len(rows) == 25
    assert sum(r["n_lines"] for r in rows) == 85
    assert all(r["src"] < r["dst"] for r in rows)


def test_every_pair_of_a_long_list(spark):
    ids = [f"{i:014x}" for i in range(2100)]
    log = spark.createDataFrame([(1, " ".join(reversed(ids))), (2, " ".join(ids[:3]))], "id bigint, trace_ids string")
    edges = metromap.cooccurrence_edges(log)
    assert edges.where("src < dst").count() == edges.count() == 2100 * 2099 // 2
    assert edges.where("n_lines = 2 and n_entries = 2").count() == 3


def test_degree_triangles_clusters(edges):
    degree = by_letter(graph.station_degree(edges), "degree")
    triangles = by_letter(graph.station_triangles(edges), "n_triangles")
    cluster = by_letter(graph.station_clusters(edges), "cluster_id")
    for s, (_, d, t, c, _, _) in EXPECTED.items():
        assert degree[s] == d, s
        assert triangles[s] == t, s
        assert cluster[s] == STATIONS[c], s


def test_pagerank(edges):
    pr = by_letter(graph.station_centrality(edges), "pagerank")
    for s, exp in EXPECTED.items():
        assert pr[s] == pytest.approx(exp[5], abs=1e-6), s


def test_communities_equal_clusters_after_five_rounds(edges):
    communities = by_letter(graph.station_communities(edges), "community_id")
    cluster = by_letter(graph.station_clusters(edges), "cluster_id")
    assert communities == cluster


def test_hops_from_named_station(edges):
    hops = by_letter(graph.station_hops(edges, graph.station_clusters(edges)), "hops")
    assert hops["A"] == 0 and hops["D"] == 0
    # Every station shares a line with its cluster's named station.
    assert all(hops[s] == 1 for s in "BCEFGHIJK")


def test_kcore(edges):
    core = by_letter(graph.station_kcore(edges), "core")
    assert core["A"] == 2 and core["E"] == 1
    assert {core[s] for s in "DFGHIJK"} == {6}


def test_mermaid_text(log):
    rows = metromap.mermaid_export(log).collect()
    text = {(r["section"], r["seq"]): r["text"] for r in rows}
    assert text[("header", 1)] == "graph LR"
    assert len([k for k in text if k[0] == "stations"]) == 11
    assert text[("stations", 1)] == 'S1["03951b<br/>...d95b3a"]'
    colours = {t.split("fill:")[1].split(",")[0] for k, t in text.items() if k[0] == "styles"}
    assert colours == {"#e74c3c", "#3498db"}
    assert all(" -->|line" in text[("lines", k)] for k in range(1, 11))


def test_dot_text(log):
    rows = metromap.dot_export(metromap.metro_lines_all(log)).collect()
    text = {(r["section"], r["seq"]): r["text"] for r in rows}
    assert text[("header", 1)] == "graph G {" and text[("footer", 1)] == "}"
    first = text[("lines", 1)]
    assert first.startswith('    "line1" -- "')
    assert first.count(" -- ") == len(min(LINES, key=lambda line: " ".join(STATIONS[c] for c in line)))
