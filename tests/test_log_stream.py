"""One micro-batch after another: every arriving row is either stored or in the quarantine."""

import tempfile
from collections import Counter

from logweave.streaming import log_stream

SCHEMA = (
    "id bigint, level string, created_at string, employee_code string, trace_ids string, "
    "location string, span_id string, details string, received_at timestamp_ntz"
)


def _batch(spark, rows):
    return spark.createDataFrame([(i, "INFO", "t", "E", None, "z", s, d, None) for i, s, d in rows], SCHEMA)


def test_no_row_is_lost(spark):
    paths = log_stream.StreamPaths(tempfile.mkdtemp(prefix="logweave-test-"))
    batches = [
        # One id with two stages, exact copies, a null payload that goes first, and rows without an id.
        [(1, "b", "{}"), (1, "a", "{}"), (2, "s", None), (2, "s", None), (2, "s", None), (3, "s", "x"), (3, "s", None), (None, "s", None)],
        [(1, "a", "{}"), (4, "s", None), (None, "s", None), (None, "s", None)],
    ]
    for number, rows in enumerate(batches):
        log_stream.process_batch(_batch(spark, rows), number, paths)
    stored = Counter((r["id"], r["span_id"], r["details"]) for r in log_stream.stored_table(spark, paths).collect())
    aside = Counter((r["id"], r["span_id"], r["details"]) for r in spark.read.parquet(paths.quarantine).collect())
    assert stored == Counter([(1, "a", "{}"), (2, "s", None), (3, "s", None), (4, "s", None)])
    assert stored + aside == Counter(row for rows in batches for row in rows)


def test_hits_and_hourly_counts_of_each_batch(spark):
    paths = log_stream.StreamPaths(tempfile.mkdtemp(prefix="logweave-test-"))
    watch = spark.createDataFrame([("a.mp3", "file"), (" a.mp3", None), ("s1", "session"), ("never", "file")], "identifier string, kind string")
    batches = [
        [(1, "put", '{"file_id":"a.mp3","files":["a.mp3"],"session_id":"s1"}'), (2, "put", '{"file_id":"A.mp3"}'), (None, "put", '{"file_id":"a.mp3"}')],
        [(1, "get", '{"file_id":" a.mp3"}'), (3, "get", '{"file_id":" a.mp3"}'), (4, "get", '{"files":"x a.mp3"}')],
    ]
    times = ["2026-01-05T08:59:59+00:00", "2026-01-05T09:30:00+01:00", "no time", "2026-01-05T10:00:00Z"]
    for number, rows in enumerate(batches):
        entries = [(i, "INFO", times[(i or 1) - 1], "E", None, "z", s, d, None) for i, s, d in rows]
        for _ in range(2):  # a batch that is run again after a crash changes nothing
            log_stream.process_batch(spark.createDataFrame(entries, SCHEMA), number, paths, watch)
    hits = sorted((r.identifier, r.kind, r.log_id, r.span_id) for r in log_stream.stored_hits(spark, paths).collect())
    assert hits == [(" a.mp3", None, 3, "get"), ("a.mp3", "file", 1, "put"), ("a.mp3", "file", 4, "get"), ("s1", "session", 1, "put")]
    hours = sorted((r.hour.hour, r.span_id, r.n_entries) for r in log_stream.hourly_span_counts(spark, paths).collect())
    assert hours == [(8, "put", 2), (10, "get", 1)]


def test_rows_with_a_new_id_are_stored_without_a_shuffle(spark, monkeypatch):
    plans, build = [], log_stream.build_log_table

    def noted(admitted):
        plans.append(admitted._jdf.queryExecution().executedPlan().toString())
        return build(admitted)

    monkeypatch.setattr(log_stream, "build_log_table", noted)
    paths = log_stream.StreamPaths(tempfile.mkdtemp(prefix="logweave-test-"))
    for number, rows in enumerate([[(1, "a", None), (1, "b", None), (2, "s", None)], [(2, "t", None), (3, "s", None)]]):
        log_stream.process_batch(_batch(spark, rows), number, paths)
    assert sorted((r["id"], r["span_id"]) for r in log_stream.stored_table(spark, paths).collect()) == [(1, "a"), (2, "s"), (3, "s")]
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
