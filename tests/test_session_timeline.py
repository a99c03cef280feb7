"""Session timelines against a brute-force merge of session files and the log table."""

import hashlib
import os
from collections import defaultdict

import pytest

from logweave.functions.payload import TRACE_ID_DIGITS
from logweave.plans import jobs


def _hash(text):
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:TRACE_ID_DIGITS]


def _brute_force(pairs, log):
    """Every (session, entry) where the entry's trace ids hold the hash of a file named with the session."""
    named_by_hash = defaultdict(set)
    for p in pairs:
        named_by_hash[_hash(p.identifier)].add((p.session_id, p.identifier))
    merged = defaultdict(lambda: [set(), 0])
    for e in log:
        tokens = set(t for t in (e.trace_ids or "").split(" ") if t)
        per_session = defaultdict(set)
        for t in tokens:
            for session, f in named_by_hash.get(t, ()):
                per_session[session].add(f)
        for session, files in per_session.items():
            key = (session, e.created_at, e.id, e.span_id, e.employee_code, e.level, e.location, e.trace_ids)
            merged[key][0] |= files
            merged[key][1] += 1
    return sorted(
        ((k[0], k[1], k[2], k[3], k[4], tuple(sorted(v[0])), v[1]) for k, v in merged.items()),
        key=repr,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_timeline(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = jobs.session_timeline(spark, path).collect()
    want = _brute_force(jobs.session_files(spark, path).collect(), jobs.log_table(spark, path).collect())
    assert len(want) > 0
    rows = sorted(
        ((r.session_id, r.created_at, r.log_id, r.span_id, r.employee_code, tuple(r.files), r.n_copies) for r in got),
        key=repr,
    )
    assert rows == want


def test_session_timeline_order(spark, sf001):
    got = jobs.session_timeline(spark, sf001).select("session_id", "created_at", "log_id").collect()
    keys = [(r.session_id, r.created_at is not None, r.created_at or "", r.log_id) for r in got]
    assert keys == sorted(keys)


def test_joined_rows_are_not_grouped_again(spark, sf0001):
    plan = jobs.session_timeline(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.split("Join")[0]
