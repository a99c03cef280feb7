"""Pairs of members that share a group, with hot groups split over a grid.

A plain self-join on the group key sends every pair of a hot group to one task.
Here a group with ``n`` members is cut into ``s = ceil(n / cell_rows)`` hash
buckets, and each (bucket, bucket) cell of the grid becomes its own join key,
so a hot group's pairs are spread over ``s * (s + 1) / 2`` tasks. Small groups
have one bucket and join exactly as a plain self-join would. Every unordered
pair is produced once; nothing is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members per grid bucket before a group is split.
DEFAULT_CELL_ROWS = 4096


def pairs_within_groups(
    members: DataFrame,
    group: str,
    member: str,
    low: str = "src",
    high: str = "dst",
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """One row (group, low, high) per unordered pair of distinct members of a group.

    ``members`` must hold distinct (group, member) rows; ``low < high``.
    """
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    sized = members.join(sizes, group).withColumn(
        "_s", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(cell_rows))).cast("int")
    )
    sized = sized.withColumn("_b", F.pmod(F.xxhash64(F.col(member)), F.col("_s")).cast("int"))

    left = sized.select(
        F.col(group),
        F.col(member).alias("_a"),
        F.col("_b").alias("_b1"),
        F.explode(F.sequence(F.col("_b"), F.col("_s") - 1)).alias("_b2"),
    )
    right = sized.select(
        F.col(group),
        F.col(member).alias("_c"),
        F.col("_b").alias("_b2"),
        F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_b1"),
    )
    joined = left.join(right, [group, "_b1", "_b2"]).where(
        (F.col("_b1") != F.col("_b2")) | (F.col("_a") < F.col("_c"))
    )
    return joined.select(
        F.col(group),
        F.least("_a", "_c").alias(low),
        F.greatest("_a", "_c").alias(high),
    )


def pairs_in_lists(lists: DataFrame, items: str, carry: tuple[str, ...] = (), block: int = 256) -> DataFrame:
    """One row (*carry, src, dst) per two members of each sorted list ``items`` of distinct values, ``src`` before ``dst``.

    A list is cut into blocks of ``block`` members, and every two of its blocks become a
    row of their own, dealt over all tasks. Each member then travels with its partners
    in one row, dealt by ``src``, so grouping the pairs by ``src`` moves nothing again.
    """
    last = F.floor((F.size(items) - 1) / block).cast("int")
    firsts = lists.select(*carry, items, F.explode(F.sequence(F.lit(0), last)).alias("_i"))
    both = firsts.select(*carry, items, "_i", F.explode(F.sequence("_i", last)).alias("_j"))
    blocks = both.select(
        *carry,
        (F.col("_i") == F.col("_j")).alias("_same"),
        F.slice(items, F.col("_i") * block + 1, F.lit(block)).alias("_a"),
        F.slice(items, F.col("_j") * block + 1, F.lit(block)).alias("_b"),
    ).repartition("_a", "_b")
    partners = F.transform(
        "_a",
        lambda x, i: F.struct(
            x.alias("src"), F.when(F.col("_same"), F.slice("_b", i + 2, F.lit(block))).otherwise(F.col("_b")).alias("_partners")
        ),
    )
    dealt = blocks.select(*carry, F.inline(partners)).where(F.size("_partners") > 0).repartition("src")
    return dealt.select(*carry, "src", F.explode("_partners").alias("dst"))
