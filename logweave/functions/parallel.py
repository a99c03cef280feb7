"""Keeping CPU-heavy stages as wide as the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` split over at least as many partitions as the cluster has cores.

    Payload parsing costs far more per row than reading, and a small input
    stored in few row groups would otherwise run on a few cores. Large
    inputs already have many splits and pass through unchanged, without a
    shuffle. Meant for a table as read: to count the partitions of a plan that
    holds a shuffle, Spark would run it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
