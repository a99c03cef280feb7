from logweave.operators.behavior import employee_behavior_anomalies

SCHEMA = "employee_code string, span_id string, created_at string"


def entries(employee, day, **stages):
    return [(employee, None if s == "none" else s, f"2026-01-{day:02d}T08:00:00Z") for s, n in stages.items() for _ in range(n)]


def test_odd_day_is_flagged_against_earlier_days_only(spark):
    rows = []
    for day in (1, 2):
        rows += entries("AAAA", day, list=20, none=10)
    rows += entries("AAAA", 3, purge=25)
    rows += entries("AAAA", 4, list=20, none=10)
    rows += entries("BBBB", 1, list=3)
    found = {(r.employee_code, r.day.day): r for r in employee_behavior_anomalies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 5
    assert [d for (_, d), r in sorted(found.items()) if r.is_anomaly] == [3]
    assert found["AAAA", 1].distance is None and found["AAAA", 1].z_score is None
    assert found["AAAA", 2].distance == 0  # null stages count as a stage
    assert found["AAAA", 3].distance == 1
    assert found["BBBB", 1].n_entries == 3
