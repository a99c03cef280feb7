"""Operational monitors over raw and stored entries: volumes, delays, time formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.tokens import CANONICAL_PATTERN, parse_instant, seconds_between
from logweave.operators.tracing import incidence

# Delay after which an entry counts as late.
LATE_AFTER_SECONDS = 3600


def hourly_span_counts(log_with_raw: DataFrame) -> DataFrame:
    """Entries per UTC hour and stage, with traced entries and distinct employees.

    ``log_with_raw`` is the log table built from deduplicated raw rows (rows
    equal in every field but arrival time counted once).
    """
    rows = log_with_raw.withColumn("_at", parse_instant(F.col("created_at"))).where(F.col("_at").isNotNull())
    return rows.groupBy(F.date_trunc("hour", "_at").alias("hour"), "span_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("trace_ids") != "", True)).alias("n_traced"),
        F.count_distinct("employee_code").alias("n_employees"),
    )


def late_entries(raw: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Raw entries received more than ``after_seconds`` after their creation time."""
    rows = raw.select("id", "span_id", parse_instant(F.col("created_at")).alias("created"), "received_at")
    rows = rows.withColumn("delay_seconds", seconds_between(F.col("received_at"), F.col("created")))
    return rows.where(F.col("created").isNotNull() & (F.col("delay_seconds") > after_seconds))


def timestamp_validation(raw: DataFrame) -> DataFrame:
    """Raw entries whose created_at is not canonical, with the first problem found."""
    at = F.col("created_at")
    parsed = parse_instant(at)
    utc = at.endswith("+00:00") | at.endswith("Z")
    problem = (
        F.when(at.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("unparseable"))
        .when(~utc, F.lit("non_utc_offset"))
        .when(~at.rlike(CANONICAL_PATTERN), F.lit("non_canonical"))
    )
    return raw.select("id", "created_at", problem.alias("problem")).where(F.col("problem").isNotNull())


def daily_trace_activity(log: DataFrame) -> DataFrame:
    """Per UTC day: incidence rows, active tokens, and tokens first seen that day."""
    rows = incidence(log, carry=("created_at",)).withColumn("_at", parse_instant(F.col("created_at")))
    rows = rows.where(F.col("_at").isNotNull()).withColumn("day", F.to_date("_at"))
    per_day_token = rows.groupBy("day", "trace_id").agg(F.count(F.lit(1)).alias("_n"))
    first_day = per_day_token.groupBy("trace_id").agg(F.min("day").alias("day"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_trace_ids"))
    active = per_day_token.groupBy("day").agg(
        F.sum("_n").cast("long").alias("n_entries"), F.count(F.lit(1)).alias("n_trace_ids")
    )
    return active.join(new, "day", "left").select(
        "day", "n_entries", "n_trace_ids", F.coalesce("n_new_trace_ids", F.lit(0)).alias("n_new_trace_ids")
    )
