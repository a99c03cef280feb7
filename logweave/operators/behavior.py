"""Employees whose daily mix of stages departs from their usual behaviour.

The model of an employee is their stage mix over all earlier days, so a day is
judged by what was known when it began. Two samples of one mix also differ by
chance, and the more so the fewer entries they hold. The score allows for that:
it is the chi-square statistic of the day against the history, less its
expected value, in standard deviations. So employees with few days are judged too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.tokens import parse_instant


def employee_behavior_anomalies(log: DataFrame, z: float = 5.0) -> DataFrame:
    """(employee_code, day, n_entries, distance, z_score, is_anomaly) per employee and UTC day.

    ``distance`` is the total variation distance between the day's mix and the
    history's, from 0 to 1. An employee's first day has no history: distance
    and score are null and the day isn't flagged. A null stage is a stage of
    its own. Rows with no employee or an unreadable created_at are left out.
    """
    rows = log.select("employee_code", "span_id", F.to_date(parse_instant(F.col("created_at"))).alias("day"))
    cells = rows.where("employee_code is not null and day is not null").groupBy("employee_code", "span_id", "day").agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy("employee_code", "span_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("h", F.coalesce(F.sum("c").over(before), F.lit(0)))
    days = cells.groupBy("employee_code", "day").agg(F.sum("c").alias("n"), F.sum((F.col("h") == 0).cast("int")).alias("_new"))
    earlier = Window.partitionBy("employee_code").orderBy("day")
    days = days.withColumn("m", F.sum("n").over(earlier) - F.col("n")).withColumn("stages", F.sum("_new").over(earlier))
    ratio = F.sqrt(F.col("m") / F.col("n"))
    both = cells.join(days.where("m > 0"), ["employee_code", "day"])
    # What the history's other stages add follows from the totals.
    found = both.groupBy("employee_code", "day").agg(
        F.sum(F.pow(F.col("c") * ratio - F.col("h") / ratio, 2) / (F.col("c") + F.col("h"))).alias("_chi"),
        F.sum(F.abs(F.col("c") / F.col("n") - F.col("h") / F.col("m"))).alias("_apart"),
        F.sum(F.col("h") / F.col("m")).alias("_known"),
    )
    freedom = F.greatest(F.col("stages") - 1, F.lit(1))
    score = (F.col("_chi") + F.col("n") * (1 - F.col("_known")) - freedom) / F.sqrt(2 * freedom)
    return days.join(found, ["employee_code", "day"], "left").select(
        "employee_code",
        "day",
        F.col("n").cast("long").alias("n_entries"),
        ((F.col("_apart") + 1 - F.col("_known")) / 2).alias("distance"),
        score.alias("z_score"),
        F.coalesce(score > z, F.lit(False)).alias("is_anomaly"),
    )
