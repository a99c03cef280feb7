"""Loading jobs: refusal on key violations, quarantine, merge, and reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logweave.plans import jobs
from logweave.session import table_dir
from logweave.sources import log_documents

SCHEMA = (
    "id bigint, level string, created_at string, employee_code string, trace_ids string, "
    "location string, span_id string, details string, received_at timestamp"
)


def _raw(spark, rows):
    return spark.createDataFrame(
        [(i, "INFO", c, "E", "stale", "z", "s", d, None) for i, c, d in rows], SCHEMA
    )


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="logweave-test-")


def test_refused_load_is_recorded(spark, folder):
    _raw(spark, [(1, "a", None), (1, "b", None), (2, "c", None)]).write.parquet(os.path.join(folder, "log_entries.parquet"))
    assert jobs.log_table_write(spark, folder).count() == 0
    reasons = spark.read.parquet(table_dir(spark, "strict_log_violations"))
    assert {r["id"] for r in reasons.collect()} == {1}


def test_a_load_replaces_its_tables(spark, folder):
    for name, ids in (("first", [1, 2, 2]), ("second", [3, 4, 4])):
        path = os.path.join(folder, name)
        _raw(spark, [(i, str(n), None) for n, i in enumerate(ids)]).write.parquet(os.path.join(path, "log_entries.parquet"))
        jobs.log_load_quarantine(spark, path)
    assert [r["id"] for r in spark.read.parquet(table_dir(spark, "log")).collect()] == [3]
    assert [r["id"] for r in spark.read.parquet(table_dir(spark, "log_quarantine")).collect()] == [4, 4]


def test_documents_of_any_size_give_their_entries(spark):
    long_text = F.concat(F.lit('{"id": 1, "details": "'), F.repeat(F.lit("x"), 30_000_000), F.lit('"}'))
    entry = F.concat(F.lit('{"id": 2, "level": "'), F.repeat(F.lit("y"), 1000), F.lit('"}'))
    many = F.concat(F.lit("["), F.array_join(F.array_repeat(entry, 140_000), ","), F.lit("]"))
    for content, n, size in ((long_text, 1, 30_000_000), (many, 140_000, 1000)):
        found = log_documents.log_file_entries(spark.range(1).select(F.lit("big.json").alias("file_name"), content.alias("content")))
        text = F.coalesce("details", "level")
        assert tuple(found.agg(F.count("id"), F.min(F.length(text)), F.max(F.length(text))).first()) == (n, size, size)


DOCUMENTS = [
    ("a.json", '[{"id": 1, "details": "{}"}, {"id": "2", "span_id": "s"}]', (2, 2)),
    ("b.json", '{"id": 3, "details": {"a": [1]}}', (1, 1)),
    ("c.json", "[]", (0, 0)),
    ("d.json", '[{"id": 4}', None),
    ("e.json", "", None),
    ("f.json", '\ufeff{"id": 5}', None),
    ("g.json", '{"id": 6} trailing', None),
    ("h/i/ä +%20&.json", ' [{"id": 7}, {"id": 8}, {"id": null}, {"id": 7}, {"id": 7, "level": "x"}] ', (5, 1)),
    ("j.json", '[{"id": 9}, null]', None),
    ("k.json", '[{"id": 9}, 1]', None),
    ("l.json", "[{'id': 9}]", None),
    ("m.json", '[{"id": 9}],[{"id": 9}]', None),
    ("n.json", "12", None),
    ("o.json", '[{"id": 3, "level": "other"}]', (1, 0)),
]


def test_folder_of_documents(spark):
    from logweave.plans import jobs
    from logweave.session import table_dir

    folder = tempfile.mkdtemp(prefix="logweave-test-")
    for name, content, _ in DOCUMENTS:
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(content)
    # Ids 7 and 3 are reused, and one entry has no id.
    wanted = {name: ("loaded", n[0], n[1], n[0] - n[1]) if n else ("malformed", 0, 0, 0) for name, _, n in DOCUMENTS} | {"b.json": ("loaded", 1, 0, 1)}
    for _ in range(2):
        report = {r.file_name: tuple(r)[1:] for r in jobs.load_log_folder(spark, folder).collect()}
        assert report == wanted
        assert sorted(r.id for r in spark.read.parquet(table_dir(spark, "folder_log")).collect()) == [1, 2, 8]
        assert spark.read.parquet(table_dir(spark, "folder_log_quarantine")).count() == 6


def test_documents(spark):
    docs = spark.createDataFrame(
        [
            ("a.json", '[{"id": 1, "details": "{}"}, {"id": "2", "span_id": "s"}]'),
            ("b.json", '{"id": 3}'),
            ("c.json", "[]"),
            ("d.json", '[{"id": 4}'),
            ("e.json", ""),
            ("f.json", '﻿{"id": 5}'),
            ("g.json", '{"id": 6} trailing'),
        ],
        "file_name string, content string",
    )
    entries = log_documents.log_file_entries(docs).collect()
    assert sorted((r["file_name"], r["id"]) for r in entries) == [("a.json", 1), ("a.json", 2), ("b.json", 3)]
