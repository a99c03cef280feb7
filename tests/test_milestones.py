"""Milestones and the steps before errors against plain Python over whole tables."""

import datetime
import os
import re
from collections import defaultdict

import pytest
from logweave.operators import process

INSTANT = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})")


def instant(text):
    match = INSTANT.fullmatch(text or "")
    if not match:
        return None
    day, time, offset = match.groups()
    time += "" if "." in time else "."
    return datetime.datetime.fromisoformat(f"{day}T{time.ljust(15, '0')}{offset.replace('Z', '+00:00')}").astimezone(datetime.timezone.utc).replace(tzinfo=None)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(spark, data_dir, request):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    log, phases = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("stored_log", "span_phases"))
    held = defaultdict(set)
    for r in log.collect():
        for token in set((r.trace_ids or "").split(" ")) - {""}:
            if instant(r.created_at):
                held[token].add((instant(r.created_at), r.id, r.level, r.span_id, r.employee_code))
    return log, phases, held


def test_error_precursors(tables):
    log, _, held = tables
    wanted = []
    for trace_id, rows in held.items():
        last = None
        for at, log_id, level, span_id, employee in sorted(rows, key=lambda r: r[:2]):
            if level == "ERROR":
                before = (last[1], last[3], last[4], (at - last[0]).total_seconds()) if last else (None,) * 4
                wanted.append((log_id, trace_id, span_id, *before))
            else:
                last = (at, log_id, level, span_id, employee)
    found = [tuple(r) for r in process.error_precursors(log).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr) and len(found) > 20


def test_lifecycle_milestones(tables):
    log, phases, held = tables
    phase_of = {r.span_id: r.phase for r in phases.collect()}
    now = max(r[0] for rows in held.values() for r in rows)
    wanted = []
    for trace_id, rows in held.items():
        times, last = [], datetime.datetime.min
        for phase in ("upload", "external", "finalize", "poll"):
            last = last and min((r[0] for r in rows if phase_of.get(r[3]) == phase and r[0] >= last), default=None)
            times.append(last)
        reached = [t for t in times if t]
        if reached:
            status = ("uploaded", "processed", "finalized", "available")[len(reached) - 1]
            wanted.append((trace_id, status, *times, None if len(reached) == 4 else (now - reached[-1]).total_seconds()))
    found = [tuple(r) for r in process.lifecycle_milestones(log, phases).collect()]
    assert sorted(found, key=repr) == sorted(wanted, key=repr) and len({r[1] for r in found}) > 1
