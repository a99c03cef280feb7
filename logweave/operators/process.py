"""Process mining over trace id timelines: stage sequences, hand-offs, bursts, latency.

Every timeline question orders a trace id's incidence rows by created_at as
text (nulls first), then entry id, then token position, and looks at
consecutive rows. Consecutive rows are found with
:func:`logweave.functions.sequence.with_previous`, which keeps a hot trace
id's timeline spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.joins import bounded_broadcast
from logweave.functions.sequence import minute_bucket, numbered_runs, with_last, with_previous
from logweave.functions.tokens import distinct_tokens, parse_instant, seconds_between
from logweave.operators.tracing import incidence, timeline_order
from logweave.session import materialized

# Silence that separates two polling bursts.
BURST_GAP_SECONDS = 30 * 60


def _consecutive(rows: DataFrame, values: list[str]) -> DataFrame:
    return with_previous(rows, "trace_id", timeline_order(), values, minute_bucket(F.col("created_at")))


def stage_transitions(log: DataFrame) -> DataFrame:
    """Directly-follows counts of stages within trace id timelines (null is a stage)."""
    rows = _consecutive(incidence(log, carry=("span_id", "created_at")), ["span_id"])
    steps = rows.where(F.col("has_prev")).select(
        "trace_id", F.col("prev_span_id").alias("from_span"), F.col("span_id").alias("to_span")
    )
    per_trace = steps.groupBy("from_span", "to_span", "trace_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_trace.groupBy("from_span", "to_span").agg(
        F.sum("_n").cast("long").alias("n_transitions"), F.count(F.lit(1)).alias("n_traces")
    )


def stage_transition_model(transitions: DataFrame) -> DataFrame:
    """First-order model: probability of each next stage given the current one."""
    totals = transitions.groupBy("from_span").agg(F.sum("n_transitions").alias("_t"))
    totals = totals.withColumnRenamed("from_span", "_from")
    joined = transitions.join(totals, transitions["from_span"].eqNullSafe(totals["_from"]))
    return joined.select("from_span", "to_span", (F.col("n_transitions") / F.col("_t")).alias("probability"))


def lifecycle_surprise(log: DataFrame) -> DataFrame:
    """Mean negative log-probability of each trace id's transitions under the fitted model."""
    rows = _consecutive(incidence(log, carry=("span_id", "created_at")), ["span_id"])
    steps = rows.where(F.col("has_prev")).select(
        "trace_id", F.col("prev_span_id").alias("from_span"), F.col("span_id").alias("to_span")
    )
    model = stage_transition_model(
        steps.groupBy("from_span", "to_span", "trace_id").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("from_span", "to_span").agg(F.sum("_n").alias("n_transitions"))
    )
    # One row per distinct (from, to) stage pair: bounded by the square of the stage vocabulary.
    model = bounded_broadcast(model.withColumnRenamed("from_span", "_from").withColumnRenamed("to_span", "_to"))
    scored = steps.join(
        model, steps["from_span"].eqNullSafe(model["_from"]) & steps["to_span"].eqNullSafe(model["_to"])
    )
    return scored.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.avg(-F.ln("probability")).alias("surprise")
    )


def lifecycle_start_stages(log: DataFrame) -> DataFrame:
    """Trace ids counted by the stage of their first incidence row."""
    rows = incidence(log, carry=("span_id", "created_at"))
    order = F.struct(F.col("created_at").isNotNull(), "created_at", "log_id", "token_pos")
    first = rows.groupBy("trace_id").agg(F.min_by("span_id", order).alias("first_span"))
    return first.groupBy("first_span").agg(F.count(F.lit(1)).alias("n_traces"))


def trace_handoffs(log: DataFrame) -> DataFrame:
    """Per trace id: distinct employees and how often consecutive rows change employee."""
    rows = incidence(log, carry=("employee_code", "created_at")).where(F.col("employee_code").isNotNull())
    rows = _consecutive(rows, ["employee_code"])
    return rows.groupBy("trace_id").agg(
        F.count_distinct("employee_code").alias("n_employees"),
        F.count(F.when(F.col("has_prev") & (F.col("prev_employee_code") != F.col("employee_code")), True)).alias(
            "n_handoffs"
        ),
    )


def _instant_rows(log: DataFrame) -> DataFrame:
    rows = incidence(log, carry=("span_id", "created_at")).withColumn("at", parse_instant(F.col("created_at")))
    return rows.where(F.col("at").isNotNull())


def _instant_order():
    return ["at", "log_id", "token_pos"]


def _instant_bucket():
    return F.date_format(F.col("at"), "yyyy-MM-dd HH:mm")


def polling_sessions(log: DataFrame, gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Bursts of each trace id's activity separated by more than ``gap_seconds`` of silence."""
    rows = numbered_runs(
        _instant_rows(log), "trace_id", _instant_order(), "at", lambda at, before: seconds_between(at, before) > gap_seconds,
        _instant_bucket(), "session_no",
    )
    return rows.groupBy("trace_id", "session_no").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count(F.lit(1)).alias("n_entries")
    ).select("trace_id", F.col("session_no").cast("int").alias("session_no"), "started_at", "ended_at", "n_entries")


def trace_gaps(log: DataFrame) -> DataFrame:
    """Per trace id with two or more timed rows: the longest gap, and the earliest such gap."""
    rows = with_previous(_instant_rows(log), "trace_id", _instant_order(), ["at"], _instant_bucket())
    gaps = rows.where(F.col("has_prev")).select(
        "trace_id", F.col("prev_at").alias("gap_start"), F.col("at").alias("gap_end"),
        seconds_between(F.col("at"), F.col("prev_at")).alias("max_gap_seconds"),
    )
    best = gaps.groupBy("trace_id").agg(
        F.max_by(
            F.struct("max_gap_seconds", "gap_start", "gap_end"),
            F.struct(F.col("max_gap_seconds"), -F.unix_micros("gap_start")),
        ).alias("_g")
    )
    return best.select("trace_id", "_g.max_gap_seconds", "_g.gap_start", "_g.gap_end")


def upload_to_finalize_latency(log: DataFrame, phases: DataFrame) -> DataFrame:
    """Seconds from each trace id's first upload to its first finalize at or after it."""
    mapping = bounded_broadcast(phases.select("span_id", "phase").where(F.col("span_id").isNotNull()))
    rows = _instant_rows(log).join(mapping, "span_id")
    uploads = rows.where(F.col("phase") == "upload").groupBy("trace_id").agg(F.min("at").alias("uploaded_at"))
    finals = rows.where(F.col("phase") == "finalize").select("trace_id", "at")
    after = finals.join(uploads, "trace_id").where(F.col("at") >= F.col("uploaded_at"))
    first = after.groupBy("trace_id", "uploaded_at").agg(F.min("at").alias("finalized_at"))
    return first.select(
        "trace_id", "uploaded_at", "finalized_at",
        seconds_between(F.col("finalized_at"), F.col("uploaded_at")).alias("latency_seconds"),
    )


# Relative rank error of the dwell-time quantiles is 1 / DWELL_ACCURACY.
DWELL_ACCURACY = 10_000


def stage_dwell_times(log: DataFrame, accuracy: int = DWELL_ACCURACY) -> DataFrame:
    """Time between consecutive timed rows of trace ids, per (from stage, to stage).

    Rows are each trace id's incidence rows with a parseable time, in time
    order (entry id, token position and then stage break ties, so repeated
    entry ids with different stages still give one order). Each pair of consecutive
    rows is one step from the first row's stage to the second's; null is a
    stage. Per stage pair: the number of steps, the exact minimum, mean and
    maximum seconds, and the median, 90th and 99th percentiles as Spark's
    percentile sketch, whose rank error is at most 1 / ``accuracy`` of the
    steps. The sketch is merged map-side, so a stage pair that holds most
    steps still costs one bounded buffer per task.
    """
    order = [*_instant_order(), "span_id"]
    rows = with_previous(_instant_rows(log), "trace_id", order, ["at", "span_id"], _instant_bucket())
    steps = rows.where(F.col("has_prev")).select(
        F.col("prev_span_id").alias("from_span"),
        F.col("span_id").alias("to_span"),
        seconds_between(F.col("at"), F.col("prev_at")).alias("seconds"),
    )
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    dwell = steps.groupBy("from_span", "to_span").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.min("seconds").alias("min_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        quantiles.alias("_q"),
        F.max("seconds").alias("max_seconds"),
    )
    return dwell.select(
        "from_span", "to_span", "n_steps", "min_seconds", "mean_seconds",
        F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"), "max_seconds",
    )


def error_precursors(log: DataFrame) -> DataFrame:
    """For each error and trace id it carries, the last entry before it with that trace id that is no error.

    Earlier means by instant, then by entry id; entries without a readable time
    are left out. Errors in between are skipped, so a burst of errors shares one
    precursor. An error without any keeps its row.
    """
    rows = log.select(
        F.col("id").alias("log_id"), "level", "span_id", "employee_code", parse_instant(F.col("created_at")).alias("at"),
        F.explode(distinct_tokens(F.col("trace_ids"))).alias("trace_id"),
    ).where(F.col("at").isNotNull())
    is_error = F.col("level").eqNullSafe("ERROR")
    rows = with_last(rows, "trace_id", ["at", "log_id"], ["log_id", "span_id", "employee_code", "at"], ~is_error, _instant_bucket(), "prev")
    return rows.where(is_error).select(
        "log_id", "trace_id", "span_id",
        F.col("prev.log_id").alias("prev_log_id"), F.col("prev.span_id").alias("prev_span_id"),
        F.col("prev.employee_code").alias("prev_employee_code"), seconds_between(F.col("at"), F.col("prev.at")).alias("gap_seconds"),
    )


# What a file goes through, in order: each milestone's column, the phase that reaches it, and its status.
MILESTONES = (
    ("uploaded_at", "upload", "uploaded"),
    ("processed_at", "external", "processed"),
    ("finalized_at", "finalize", "finalized"),
    ("available_at", "poll", "available"),
)


def lifecycle_milestones(log: DataFrame, phases: DataFrame) -> DataFrame:
    """How far each uploaded trace id got, when it reached each milestone, and how long it has waited since.

    A milestone is the first entry of its phase at or after the milestone before
    it, so an early finalize doesn't count. ``waiting_seconds`` runs from the last
    milestone to the latest time in the log, and is null once all are reached.
    Each step compares a trace id's entries with one row, so its earliest match is
    found by an aggregation that starts where the entries lie.
    """
    timed = _instant_rows(log)
    now = timed.agg(F.max("at")).first()[0]
    mapping = bounded_broadcast(phases.select("span_id", "phase").where(F.col("phase").isin(*[phase for _, phase, _ in MILESTONES])))
    rows = materialized(timed.join(mapping, "span_id").select("trace_id", "phase", "at").distinct())
    (first, phase, status), *later = MILESTONES
    reached = rows.where(F.col("phase") == phase).groupBy("trace_id").agg(F.min("at").alias(first))
    last, status = F.col(first), F.lit(status)
    for name, phase, reached_status in later:
        reached = materialized(reached)
        before = reached.columns[-1]
        after = rows.where(F.col("phase") == phase).join(reached.select("trace_id", before), "trace_id").where(F.col("at") >= F.col(before))
        reached = reached.join(after.groupBy("trace_id").agg(F.min("at").alias(name)), "trace_id", "left")
        last = F.coalesce(F.col(name), last)
        status = F.when(F.col(name).isNotNull(), reached_status).otherwise(status)
    waiting = F.when(F.col(MILESTONES[-1][0]).isNull(), seconds_between(F.lit(now).cast("timestamp"), last))
    return reached.select("trace_id", status.alias("status"), *[name for name, _, _ in MILESTONES], waiting.alias("waiting_seconds"))
