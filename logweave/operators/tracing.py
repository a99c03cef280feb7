"""Tracing entities through a log table: incidence, counts, timelines, links.

A log table has one row per entry with a space-separated ``trace_ids`` list.
Its *incidence* has one row per (entry, token) and is the base of every
per-entity question. Ordered questions use a total order per trace id:
created_at as text (nulls first), then entry id, then token position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.joins import bounded_broadcast
from logweave.functions.pairs import pairs_within_groups
from logweave.functions.sequence import minute_bucket, numbered_runs
from logweave.functions.tokens import has_tokens, tokens
from logweave.session import materialized

INCIDENCE_CARRY = ("span_id", "created_at", "employee_code")


def timeline_order() -> list[str]:
    """Columns of the total order of a trace id's incidence rows (ascending, nulls first)."""
    return ["created_at", "log_id", "token_pos"]


def incidence(log: DataFrame, carry: tuple[str, ...] = INCIDENCE_CARRY) -> DataFrame:
    """One row per (entry, token): ``log_id``, carried columns, ``token_pos`` and ``trace_id``.

    Tokens keep their order and repeats ('a a' gives two rows); empty pieces
    of the list are dropped.
    """
    return log.select(
        F.col("id").alias("log_id"),
        *carry,
        F.posexplode(tokens(F.col("trace_ids"))).alias("token_pos", "trace_id"),
    )


def traced_entries(log: DataFrame) -> DataFrame:
    """Entries whose ``trace_ids`` is neither null nor '', in time order."""
    return (
        log.where(F.col("trace_ids").isNotNull() & (F.col("trace_ids") != ""))
        .select("id", "span_id", "trace_ids", "created_at")
        .orderBy(F.col("created_at").asc_nulls_first(), "id")
    )


def trace_incidence(log: DataFrame) -> DataFrame:
    """Incidence in time order with the stored column names."""
    return (
        incidence(log)
        .orderBy(F.col("created_at").asc_nulls_first(), "log_id", "token_pos")
        .select("log_id", "span_id", "created_at", "employee_code", "trace_id")
    )


def log_lookup(
    log: DataFrame, span_id: str | None = None, start: str | None = None, end: str | None = None, trace_ids: str | None = None
) -> DataFrame:
    """Entries of one stage with ``start <= created_at < end`` (text order) and exactly the list ``trace_ids``.

    What is None does not restrict the entries. All predicates reach the Parquet scan as pushed filters, so a table
    written in created_at order skips row groups outside the range.
    """
    created = F.col("created_at")
    wanted = [(span_id, F.col("span_id") == span_id), (start, created >= start), (end, created < end), (trace_ids, F.col("trace_ids") == trace_ids)]
    for value, matches in wanted:
        if value is not None:
            log = log.where(matches)
    return log.select("id", "level", "created_at", "employee_code", "trace_ids", "location", "span_id")


def distinct_trace_ids(log: DataFrame) -> DataFrame:
    """Every token once, ascending bytewise."""
    return incidence(log, carry=()).select("trace_id").distinct().orderBy("trace_id")


def entity_cardinality(log: DataFrame) -> DataFrame:
    """Number of distinct tokens."""
    return incidence(log, carry=()).agg(F.count_distinct("trace_id").cast("long").alias("n_entities"))


def trace_summary(log: DataFrame) -> DataFrame:
    """Per token: incidence rows, first and last created_at as text."""
    return (
        incidence(log, carry=("created_at",))
        .groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("entry_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )


def lifecycle_timeline(log: DataFrame) -> DataFrame:
    """Every incidence row with its token's count; most referenced ids first, each in time order.

    The counts come from an aggregate joined back on trace id, not from a
    window, so a hot id's rows are not forced into one task: the aggregate is
    partial on the map side and the join can be split by adaptive skew handling.
    """
    rows = incidence(log)
    counts = rows.groupBy("trace_id").agg(F.count(F.lit(1)).alias("entry_count"))
    return (
        rows.join(counts, "trace_id")
        .orderBy(F.desc("entry_count"), "trace_id", F.col("created_at").asc_nulls_first(), "log_id", "token_pos")
        .select(
            F.col("trace_id").alias("hash_id"), "entry_count", "span_id", "created_at", "employee_code"
        )
    )


def hot_trace_ids(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most referenced tokens, ties by token."""
    ranked = trace_summary(log).orderBy(F.desc("entry_count"), "trace_id").limit(n)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("entry_count"), "trace_id")).cast("int").alias("rank"),
        "trace_id",
        "entry_count",
        "first_seen",
        "last_seen",
    )


def _entry_blocks(log: DataFrame, link_employee: bool, block: int) -> DataFrame:
    """(no, keys, ids): entries with the same link keys, in blocks of about ``block`` entry ids."""
    keys = incidence(log, carry=()).select("log_id", F.concat(F.lit("t:"), F.col("trace_id")).alias("key"))
    if link_employee:
        employees = log.where(F.col("employee_code").isNotNull()).select(
            F.col("id").alias("log_id"),
            F.concat(F.lit("e:employee_code:"), F.col("employee_code")).alias("key"),
        )
        keys = keys.unionByName(employees)
    entries = materialized(keys.where("log_id is not null").groupBy("log_id").agg(F.array_sort(F.collect_set("key")).alias("keys")))
    sizes = entries.groupBy("keys").agg(F.count(F.lit(1)).alias("_n"))
    part = F.pmod(F.xxhash64("log_id"), F.ceil(F.col("_n") / block))
    blocks = entries.join(sizes, "keys").groupBy("keys", part.alias("_part")).agg(F.collect_list("log_id").alias("ids"))
    return materialized(blocks.select(F.monotonically_increasing_id().alias("no"), "keys", "ids"))


def entry_links(log: DataFrame, link_employee: bool = False, block: int = 1024) -> DataFrame:
    """Entry graph: pairs of entries sharing keys, with the number of shared keys.

    Keys are an entry's distinct tokens, plus ``employee_code:<code>`` when
    ``link_employee``. Entries with the same keys are compared as one, and two such
    groups are linked at the smallest key that they share, where all their shared keys
    are counted at once. So each pair of entries is made once, as a row of the
    result, and pairs are neither shuffled nor stored. Hot keys are split over a grid
    (see :func:`logweave.functions.pairs.pairs_within_groups`).
    """
    blocks = _entry_blocks(log, link_employee, block)
    members = blocks.select(F.explode("keys").alias("key"), F.struct("no", "keys", "ids").alias("block"))
    met = pairs_within_groups(members, "key", "block", "a", "b", cell_rows=block)
    met = met.select("key", F.array_intersect("a.keys", "b.keys").alias("common"), F.col("a.ids").alias("x"), F.col("b.ids").alias("y"))
    first = F.when(F.array_min("common") == F.col("key"), F.col("x")).otherwise(F.array().cast("array<bigint>"))
    across = met.select("common", F.explode(first).alias("x"), "y")
    within = blocks.where(F.size("ids") > 1).select(F.col("keys").alias("common"), F.explode("ids").alias("x"), F.col("ids").alias("y"))

    def counted(pairs: DataFrame) -> DataFrame:
        shared = [F.size("common").cast("long").alias("shared")]
        if link_employee:
            shared.append(F.size(F.filter("common", lambda k: k.startswith("t:"))).cast("long").alias("trace_shared"))
        return pairs.select("x", "y", *shared).select("x", F.explode("y").alias("y"), *[F.col(c) for c in ("shared", "trace_shared")[: len(shared)]])

    columns = [F.least("x", "y").alias("src_id"), F.greatest("x", "y").alias("dst_id"), "shared", *["trace_shared"] * link_employee]
    return counted(across).select(*columns).unionByName(counted(within).where("x < y").select(*columns))


def employee_pairs(log: DataFrame) -> DataFrame:
    """Pairs of employees who handled a common trace id, with how many they share."""
    handled = (
        incidence(log, carry=("employee_code",))
        .where(F.col("employee_code").isNotNull())
        .select("trace_id", "employee_code")
        .distinct()
    )
    pairs = pairs_within_groups(handled, "trace_id", "employee_code", "employee_a", "employee_b")
    return pairs.groupBy("employee_a", "employee_b").agg(F.count(F.lit(1)).alias("n_trace_ids"))


def _phase_rows(log: DataFrame, phases: DataFrame | None) -> DataFrame:
    rows = incidence(log, carry=("span_id", "created_at"))
    if phases is None:
        return rows.withColumn("phase", F.col("span_id"))
    mapping = phases.select("span_id", F.col("phase").alias("_mapped")).where(F.col("span_id").isNotNull())
    rows = rows.join(bounded_broadcast(mapping), "span_id", "left")
    return rows.withColumn("phase", F.coalesce(F.col("_mapped"), F.col("span_id"))).drop("_mapped")


def lifecycle_phases(log: DataFrame, phases: DataFrame | None = None) -> DataFrame:
    """Runs of consecutive same-phase rows in each trace id's timeline.

    An unmapped stage, or one mapped to null, is its own phase; a phase may
    recur later as a new run.
    """
    rows = _phase_rows(log, phases)
    rows = numbered_runs(
        rows, "trace_id", timeline_order(), "phase", lambda phase, before: ~phase.eqNullSafe(before),
        minute_bucket(F.col("created_at")), "phase_no",
    )
    ordering = F.struct(F.col("created_at").isNotNull(), "created_at", "log_id", "token_pos")
    return rows.groupBy("trace_id", "phase_no").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min_by("created_at", ordering).alias("started_at"),
        F.max_by("created_at", ordering).alias("ended_at"),
        F.min_by("phase", ordering).alias("phase"),
    ).select(
        "trace_id", F.col("phase_no").cast("int").alias("phase_no"), "phase", "n_entries", "started_at", "ended_at"
    )


def lifecycle_variants(log: DataFrame, phases: DataFrame | None = None) -> DataFrame:
    """How many trace ids follow each distinct sequence of phases."""
    runs = lifecycle_phases(log, phases)
    per_trace = runs.groupBy("trace_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("phase_no", F.coalesce("phase", F.lit("null")).alias("p")))),
                lambda r: r["p"],
            ),
            " > ",
        ).alias("variant"),
        F.sum("n_entries").alias("n_entries"),
    )
    return per_trace.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_traces"), F.sum("n_entries").cast("long").alias("n_entries")
    )


def traced_flags(log: DataFrame) -> DataFrame:
    """The log with ``n_tokens`` (repeats counted) and ``traced`` (at least one token)."""
    return log.withColumn("n_tokens", F.size(tokens(F.col("trace_ids")))).withColumn(
        "traced", has_tokens(F.col("trace_ids"))
    )


def employee_activity(log: DataFrame) -> DataFrame:
    """Per employee code: entries, traced entries, distinct tokens, first and last time."""
    flagged = traced_flags(log)
    per_entry = flagged.groupBy("employee_code").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("traced"), True)).alias("n_traced"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    distinct_ids = (
        incidence(log, carry=("employee_code",))
        .select("employee_code", "trace_id")
        .distinct()
        .groupBy("employee_code")
        .agg(F.count(F.lit(1)).alias("n_trace_ids"))
    )
    joined = per_entry.join(distinct_ids, per_entry["employee_code"].eqNullSafe(distinct_ids["employee_code"]), "left")
    return joined.select(
        per_entry["employee_code"],
        "n_entries",
        "n_traced",
        F.coalesce("n_trace_ids", F.lit(0)).alias("n_trace_ids"),
        "first_seen",
        "last_seen",
    )


def span_summary(log: DataFrame) -> DataFrame:
    """Per stage: entries, traced entries, mean tokens over traced entries, distinct tokens."""
    flagged = traced_flags(log)
    per_entry = flagged.groupBy("span_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("traced"), True)).alias("n_traced"),
        F.avg(F.when(F.col("traced"), F.col("n_tokens"))).alias("avg_tokens"),
    )
    distinct_ids = (
        incidence(log, carry=("span_id",))
        .select("span_id", "trace_id")
        .distinct()
        .groupBy("span_id")
        .agg(F.count(F.lit(1)).alias("n_trace_ids"))
    )
    joined = per_entry.join(distinct_ids, per_entry["span_id"].eqNullSafe(distinct_ids["span_id"]), "left")
    return joined.select(
        per_entry["span_id"],
        "n_entries",
        "n_traced",
        "avg_tokens",
        F.coalesce("n_trace_ids", F.lit(0)).alias("n_trace_ids"),
    )


def trace_span_matrix(log: DataFrame) -> DataFrame:
    """Per (trace id, stage): incidence rows and distinct non-null employees."""
    return (
        incidence(log, carry=("span_id", "employee_code"))
        .groupBy("trace_id", "span_id")
        .agg(F.count(F.lit(1)).alias("n_entries"), F.count_distinct("employee_code").alias("n_employees"))
    )


def top_lines_by_frequency(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` multi-id lists stored on the most entries, ties by list text."""
    counted = (
        log.where(F.col("trace_ids").contains(" "))
        .groupBy("trace_ids")
        .agg(F.count(F.lit(1)).alias("n_entries"))
        .orderBy(F.desc("n_entries"), "trace_ids")
        .limit(n)
    )
    return counted.select(
        F.row_number().over(Window.orderBy(F.desc("n_entries"), "trace_ids")).cast("int").alias("rank"),
        "trace_ids",
        "n_entries",
    )
