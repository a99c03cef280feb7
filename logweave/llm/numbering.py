"""Running totals within groups, without one task per group.

Rows of a group are dealt to hash buckets, about as many buckets as each holds
rows. A window adds up within a bucket, and a small table of bucket totals
supplies what lies before it. A group with a third of all rows is thereby
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    """The square root of the rows, so that buckets and bucket sizes grow together."""
    return max(1, round(rows**0.5))


def running_total(df: DataFrame, group: str, value: str, order: list[str], buckets: int, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of its group that come before.

    The order is pseudorandom but fixed: by a hash of the ``order`` columns,
    then by the columns themselves. ``group`` must not be null. Rows that
    agree in every ``order`` column are taken in any order.
    """
    hashed = df.withColumn("_h", F.xxhash64(*order))
    cut = hashed.withColumn("_bucket", F.pmod("_h", F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group, "_bucket").orderBy("_h", *order).rowsBetween(Window.unboundedPreceding, -1)
    within = cut.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        cut.groupBy(group, "_bucket")
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_offset", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .drop("_sum")
    )
    return (
        within.join(totals, [group, "_bucket"])
        .withColumn(name, (F.col("_within") + F.col("_offset")).cast("long"))
        .drop("_h", "_bucket", "_within", "_offset")
    )
