"""Jobs over a small log written out here, against results worked out by hand. All entries are made up."""

import datetime
import hashlib
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logweave.operators import embeddings, graph, ingest, metromap, sketches, tracing
from logweave.plans import jobs
from logweave.session import table_dir

DAY = "2026-01-05T"
STORED = [
    # id, time, trace ids, stage
    (1, "08:00", "a b", "put"),
    (2, "08:01", "a b", "put.more"),
    (3, "08:02", "a", "close"),
    (4, "08:03", "b c", "purge"),
    (5, None, "d", None),
    (6, "08:04", "", "purge"),
    (7, "08:05", "e f", "purge"),
]
PHASES = [("put", "upload"), ("put.more", "upload"), ("close", "finalize"), ("purge", None)]
RAW = [
    # id, time, employee, stage, payload, minute of arrival
    (1, "08:10", "AAAA", "put", {"file_id": "x.pdf", "session_id": "s1"}, 11),
    (1, "08:10", "AAAA", "put", {"file_id": "x.pdf", "session_id": "s1"}, 30),
    (2, "08:20", "BBBB", "put", {"file_ids": ["x.pdf", "y.pdf"], "session_id": "s1"}, 21),
    (3, "09:00", "AAAA", "list", {}, 59),
    (4, "09:10", "AAAA", "list", {"what": "y.pdf"}, 59),
    (5, "09:20", "AAAA", "list", {"what": "z.pdf"}, 59),
    (5, "09:20", "CCCC", "list", {"what": "z.pdf"}, 59),
]


def at(time):
    return time and f"{DAY}{time}:00.000000+00:00"


def trace_id(identifier):
    return hashlib.md5(identifier.encode()).hexdigest()[:14]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("log")

    def write(name, columns, values):
        fields = [c.split(":") for c in columns.split()]
        types = {"l": pa.int64(), "s": pa.string(), "t": pa.timestamp("us", tz="UTC")}
        table = pa.table({f: pa.array([v[i] for v in values], types[t]) for i, (f, t) in enumerate(fields)})
        pq.write_table(table, path / f"{name}.parquet")

    write(
        "stored_log", "id:l level:s created_at:s employee_code:s trace_ids:s location:s span_id:s",
        [(i, "INFO", at(time), "AAAA", ids, "host", stage) for i, time, ids, stage in STORED],
    )
    write("span_phases", "span_id:s phase:s", PHASES)
    write(
        "log_entries",
        "id:l level:s created_at:s employee_code:s trace_ids:s location:s span_id:s details:s _bulk_data:s _bulk_data_error:s received_at:t",
        [
            (i, "INFO", at(time), who, "stale", "host", stage, json.dumps(payload), None, None, datetime.datetime(2026, 1, 5, 9, minute))
            for i, time, who, stage, payload, minute in RAW
        ],
    )
    write("watch_identifiers", "identifier:s kind:s", [("y.pdf", "file"), ("nowhere.pdf", "file")])
    entries = [
        {"id": i, "level": "INFO", "created_at": at(time), "employee_code": who, "trace_ids": None, "location": "host", "span_id": stage, "details": json.dumps(payload)}
        for i, time, who, stage, payload, _ in RAW
    ]
    documents = [("good.json", json.dumps(entries)), ("one.json", json.dumps({**entries[3], "id": None})), ("cut.json", json.dumps(entries)[:-9])]
    write("log_files", "file_name:s content:s", documents)
    return str(path)


def test_variants_count_phase_sequences(spark, folder):
    assert rows(jobs.lifecycle_variants(spark, folder)) == [
        ("null", 1, 1), ("purge", 3, 3), ("upload > finalize", 1, 3), ("upload > purge", 1, 3),
    ]


def test_surprise_is_the_mean_negative_log_probability(spark, folder):
    # put is always followed by put.more, and that by close or purge, half of the time each.
    found = rows(jobs.lifecycle_surprise(spark, folder))
    assert found == [("a", 2, pytest.approx(0.34657359)), ("b", 2, pytest.approx(0.34657359))]


def test_sketches_of_a_small_log_are_exact(spark, folder):
    assert rows(jobs.approx_distinct_trace_ids(spark, folder)) == [(6,)]
    assert rows(jobs.approx_entry_count_quantiles(spark, folder)) == [(0.5, 1), (0.9, 3), (0.99, 3), (0.999, 3)]
    assert rows(jobs.approx_heavy_hitters(spark, folder)) == [("a", 3), ("b", 3), ("c", 1), ("d", 1), ("e", 1), ("f", 1)]
    log = spark.read.parquet(os.path.join(folder, "stored_log.parquet"))
    assert rows(sketches.approx_heavy_hitters(log, support=0.3)) == [("a", 3), ("b", 3)]


def test_clusters_of_entries_and_lines(spark, folder):
    assert rows(jobs.entry_clusters(spark, folder), "log_id", "cluster_id", "n_entries") == [
        (1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1), (7, 7, 1),
    ]
    lines = {r.line_no: r.trace_ids for r in jobs.metro_lines_all(spark, folder).collect()}
    found = {lines[r.line_no]: (r.cluster_id, r.n_stops) for r in jobs.cluster_lines(spark, folder).collect()}
    assert found == {"a b": ("a", 2), "b c": ("a", 2), "e f": ("e", 2)}


def test_station_anomalies_by_degree(spark, folder):
    # Degrees 1, 2, 1, 1, 1: mean 1.2, deviation 0.4.
    found = rows(jobs.station_anomalies(spark, folder))
    assert found == [(s, 2 if s == "b" else 1, pytest.approx(2.0 if s == "b" else -0.5), False) for s in "abcef"]
    low_bar = graph.station_anomalies(jobs.cooccurrence_edges(spark, folder), z=1.5)
    assert rows(low_bar.where("is_anomaly"), "trace_id") == [("b",)]


def test_approximate_similar_lines_report_exact_similarities(spark):
    ten = [f"t{i}" for i in range(10)]
    lists = [(1, " ".join(ten)), (2, " ".join(ten[:9])), (3, " ".join(ten[:5])), (4, "x y"), (5, "y x"), (6, "x")]
    lines = spark.createDataFrame(lists, "line_no long, trace_ids string")
    assert rows(metromap.approx_similar_lines(lines)) == [(1, 2, 0.9), (4, 5, 1.0)]


def test_embeddings_place_stations_by_the_lists_they_share(spark):
    groups = [[f"{g}{i}" for i in range(8)] for g in "pqr"]
    lists = [(" ".join(group[i:] + group[: i - 3]),) for group in groups for i in range(8)] + [("alone",), (None,), ("alone alone",)]
    found = {r.trace_id: r.embedding for r in embeddings.station_embeddings(spark.createDataFrame(lists, "trace_ids string")).collect()}
    assert sorted(found) == sorted(t for group in groups for t in group)

    def nearness(a, b):
        return sum(x * y for x, y in zip(found[a], found[b]))

    assert all(nearness(t, t) == pytest.approx(1) for t in found)
    inside = min(nearness(a, b) for group in groups for a in group for b in group)
    across = max(nearness(a, b) for a in found for b in found if a[0] != b[0])
    assert inside > across


def test_dictionary_of_identifiers_and_collisions(spark, folder):
    assert rows(jobs.trace_id_dictionary(spark, folder), "identifier", "trace_id", "n_entries", "first_seen", "last_seen") == [
        ("s1", trace_id("s1"), 3, at("08:10"), at("08:20")),
        ("x.pdf", trace_id("x.pdf"), 3, at("08:10"), at("08:20")),
        ("y.pdf", trace_id("y.pdf"), 2, at("08:20"), at("09:10")),
        ("z.pdf", trace_id("z.pdf"), 2, at("09:20"), at("09:20")),
    ]
    assert rows(jobs.hash_collisions(spark, folder)) == []
    known = spark.createDataFrame([("t1", "y"), ("t1", "x"), ("t2", "z")], "trace_id string, identifier string")
    assert rows(ingest.hash_collisions(known)) == [("t1", 2, ["x", "y"])]


def test_session_files(spark, folder):
    assert rows(jobs.session_files(spark, folder), "session_id", "identifier", "n_entries", "first_seen") == [
        ("s1", "x.pdf", 3, at("08:10")), ("s1", "y.pdf", 1, at("08:20")),
    ]


def test_untraced_and_hourly_counts(spark, folder):
    assert rows(jobs.untraced_spans(spark, folder), "span_id", "n_entries", "n_untraced", "share") == [("list", 4, 1, 0.25), ("put", 3, 0, 0.0)]
    hourly = jobs.hourly_span_counts(spark, folder).selectExpr("hour(hour)", "span_id", "n_entries", "n_traced", "n_employees")
    assert rows(hourly) == [(8, "put", 2, 2, 2), (9, "list", 4, 3, 2)]  # the resend counts once


def test_entity_timeline_follows_watched_names(spark, folder):
    assert [tuple(r) for r in jobs.entity_timeline(spark, folder).collect()] == [
        ("y.pdf", "file", trace_id("y.pdf"), 2, 2, "put", at("08:20"), "BBBB"),
        ("y.pdf", "file", trace_id("y.pdf"), 2, 4, "list", at("09:10"), "AAAA"),
    ]


def test_timeline_of_a_raw_log_leaves_out_conflicting_entries(spark, folder):
    x, y, s = (trace_id(i) for i in ("x.pdf", "y.pdf", "s1"))
    times = {x: ("08:10", "08:20"), y: ("08:20", "09:10"), s: ("08:10", "08:20")}
    found = jobs.raw_lifecycle_timeline(spark, folder).select("hash_id", "entry_count", "created_at").collect()
    assert [tuple(r) for r in found] == [(i, 2, at(time)) for i in sorted(times) for time in times[i]]


def test_load_of_documents_keeps_clean_entries_and_lists_the_rest(spark, folder):
    loaded = jobs.log_file_load(spark, folder)
    x, y, s = (trace_id(i) for i in ("x.pdf", "y.pdf", "s1"))
    assert rows(loaded, "id", "trace_ids") == [(1, f"{x} {s}"), (2, f"{x} {y} {s}"), (3, ""), (4, y)]
    refused = spark.read.parquet(table_dir(spark, "file_log_quarantine"))
    assert rows(refused, "reason", "id", "employee_code") == [("conflicting_id", 5, "AAAA"), ("conflicting_id", 5, "CCCC"), ("null_id", None, "AAAA")]
    report = spark.read.parquet(table_dir(spark, "file_log_report"))
    assert rows(report.where("status = 'malformed'"), "file_name") == [("cut.json",)]


def test_entries_are_found_by_their_whole_list_of_trace_ids(spark):
    columns = "id long, created_at string, trace_ids string, span_id string, level string, employee_code string, location string"
    log = spark.createDataFrame([(*row, None, None, None) for row in STORED], columns)
    assert sorted(r.id for r in tracing.log_lookup(log, trace_ids="a b").collect()) == [1, 2]
    assert [r.id for r in tracing.log_lookup(log, "put", "08:00", "08:01", "a b").collect()] == [1]
    assert tracing.log_lookup(log, trace_ids="b a").count() == 0 and tracing.log_lookup(log).count() == len(STORED)
