"""Repaired archives and shareable logs against plain Python over whole tables."""

import hashlib
import json
import os
import re

import pytest
from logweave.operators.ingest import build_log_table, with_identifiers
from logweave.plans import jobs
from logweave.session import table_dir

FULL, CUT = re.compile("[0-9a-fA-F]{14}"), re.compile("[0-9a-fA-F]{12}")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_dir, request):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def plain_repair(lists):
    tokens = [[t for t in (text or "").split(" ") if t] for text in lists]
    full = {t.lower() for row in tokens for t in row if FULL.fullmatch(t)}
    out = []
    for row in tokens:
        new = []
        for t in row:
            if FULL.fullmatch(t):
                t = t.lower()
            elif CUT.fullmatch(t):
                matches = [f for f in full if f.startswith(t.lower())]
                t = matches[0] if len(matches) == 1 else t.lower()
            new.append(t)
        out.append(" ".join(dict.fromkeys(new)))
    return out


def test_station_report_names_every_station(spark, folder):
    found = jobs.raw_metromap_report(spark, folder).collect()
    lists, names = [], {}
    for r in with_identifiers(build_log_table(spark.read.parquet(table_dir(spark, "log")))).select("trace_ids", "_identifiers").collect():
        lists.append(r.trace_ids.split())
        for i in r["_identifiers"]:
            names.setdefault(hashlib.md5(i.encode()).hexdigest()[:14], set()).add(i)
    partners, entries, lines = {}, {}, {}
    for ids in lists:
        for t in ids:
            entries[t] = entries.get(t, 0) + 1
            if len(set(ids)) > 1:
                partners.setdefault(t, set()).update(set(ids) - {t})
                lines.setdefault(t, set()).add(" ".join(ids))
    assert {r.trace_id for r in found} == set(partners) and len(found) == len(partners)
    for r in found:
        assert r.identifiers == sorted(names[r.trace_id], key=str.encode)
        assert (r.entry_count, r.degree, r.n_lines) == (entries[r.trace_id], len(partners[r.trace_id]), len(lines[r.trace_id]))
