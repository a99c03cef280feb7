"""Stage dwell times: exact counts and extremes, quantiles within the sketch's rank error."""

import math
import os

import pytest

from compare import duck, same_rows
from logweave.operators.process import DWELL_ACCURACY
from logweave.oracles import STAGE_DWELL_STEPS_SQL
from logweave.plans import jobs


def _rank_ok(value, ordered, p, slack):
    below = sum(1 for x in ordered if x < value - 1e-9)
    at_most = sum(1 for x in ordered if x <= value + 1e-9)
    target = p * len(ordered)
    return at_most >= target - slack and below <= target + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_dwell_times(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    got = jobs.stage_dwell_times(spark, path).collect()
    want = duck(path, STAGE_DWELL_STEPS_SQL)
    exact = [(r.from_span, r.to_span, r.n_steps, r.min_seconds, r.max_seconds) for r in got]
    assert same_rows(exact, [(*w[:4], w[5]) for w in want])
    # Means are sums in whatever order the tasks add them, so they agree to rounding only.
    means = {(w[0], w[1]): w[4] for w in want}
    for r in got:
        assert math.isclose(r.mean_seconds, means[(r.from_span, r.to_span)], rel_tol=1e-12, abs_tol=1e-9)
    steps = {(w[0], w[1]): w[6] for w in want}
    for r in got:
        ordered = steps[(r.from_span, r.to_span)]
        slack = max(1.0, math.ceil(len(ordered) / DWELL_ACCURACY))
        for p, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds), (0.99, r.p99_seconds)):
            assert r.min_seconds <= v <= r.max_seconds
            assert _rank_ok(v, ordered, p, slack), (r.from_span, r.to_span, p, v)
        assert r.p50_seconds <= r.p90_seconds <= r.p99_seconds
