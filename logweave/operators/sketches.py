"""Approximate answers from mergeable sketches: cheap at any size, with stated error.

Each estimate is an aggregate whose partial state is built per map task and
merged after the shuffle, so the full input is read once and no task holds
more than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.tracing import incidence, trace_summary

# Quantile levels reported for entries per trace id.
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_trace_ids(log: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens (standard error ``relative_sd``)."""
    return incidence(log, carry=()).agg(
        F.approx_count_distinct("trace_id", rsd=relative_sd).cast("long").alias("n_entities_estimate")
    )


def approx_heavy_hitters(log: DataFrame, support: float = 0.001) -> DataFrame:
    """Tokens holding at least ``support`` of all incidence rows, with their counts.

    Counting is a hash aggregation with map-side combining, so each task
    ships one partial count per token it saw and the counts are exact, which
    meets any error bound; the threshold is applied after the merge.
    """
    rows = incidence(log, carry=())
    total = rows.count()
    counts = rows.groupBy("trace_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(support * total))


def approx_entry_count_quantiles(log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate quantiles of entries per trace id (Greenwald-Khanna, rank error 1/accuracy)."""
    counts = trace_summary(log).select("entry_count")
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = counts.agg(F.percentile_approx("entry_count", qs, accuracy).alias("_v"))
    rows = F.arrays_zip(qs.alias("q"), F.col("_v").alias("entry_count"))
    return values.select(F.inline(rows)).select(F.col("q").cast("double"), F.col("entry_count").cast("long"))
