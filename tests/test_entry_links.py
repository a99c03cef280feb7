"""Entry links against a comparison of every two entries, and a plan that never groups the pairs."""

from itertools import combinations

import pytest

from logweave.operators import tracing

ENTRIES = [(i, "A" if i % 3 else None, " ".join(t for t in "abcd" if i % (ord(t) - 95) == 0)) for i in range(1, 40)]


@pytest.mark.parametrize("link_employee", [False, True])
def test_every_linked_pair_once(spark, link_employee):
    log = spark.createDataFrame(ENTRIES, "id bigint, employee_code string, trace_ids string")
    want = []
    for (i, who, these), (j, other, those) in combinations(ENTRIES, 2):
        traced = len(set(these.split()) & set(those.split()))
        shared = traced + (link_employee and who is not None and who == other)
        if shared:
            want.append((i, j, shared, traced) if link_employee else (i, j, shared))
    links = tracing.entry_links(log, link_employee)
    assert sorted(map(tuple, links.collect())) == want
    assert sorted(map(tuple, tracing.entry_links(log, link_employee, block=3).collect())) == want
    assert "Aggregate" not in links._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
