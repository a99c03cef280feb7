"""Sharding a corpus by vector bin packing: bytes, words and rows in balance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.mixing import word_count
from logweave.llm.numbering import bucket_count, running_total
from logweave.session import materialized

# Small groups are packed in this many bundles; so many groups at most are
# large enough to be packed on their own, for each of the three measures.
BUNDLES = 16_384


# How much bytes, words and rows weigh: the shards' bytes come out near equal, the others close.
WEIGHTS = (16.0, 1.0, 1.0)


def pack_vectors(sizes: np.ndarray, bins: int) -> np.ndarray:
    """The bin of each row of ``sizes`` (one column per measure).

    Rows are taken largest first. Each goes to the bin where its dot product
    with the capacity left, both as weighted shares of the total, is highest.
    """
    total = np.maximum(sizes.sum(axis=0), 1)
    share = sizes / total * WEIGHTS
    room = np.full((bins, len(WEIGHTS)), 1 / bins) * WEIGHTS
    out = np.zeros(len(sizes), np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -share.max(axis=1))):
        out[i] = int((room @ share[i]).argmax())
        room[out[i]] -= share[i]
    return out


def even_out(sizes: np.ndarray, place: np.ndarray, bins: int) -> np.ndarray:
    """``place`` after moves from the fullest to the emptiest bin, as long as a move brings them closer."""
    place, total = place.copy(), np.bincount(place, sizes, bins)
    for _ in range(100 * bins):
        full, empty = int(total.argmax()), int(total.argmin())
        gap = total[full] - total[empty]
        there = np.flatnonzero((place == full) & (sizes < gap))
        if not len(there):
            break
        move = there[np.abs(sizes[there] - gap / 2).argmin()]
        place[move] = empty
        total[full] -= sizes[move]
        total[empty] += sizes[move]
    return place


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ``shards`` shards of near equal bytes, words and rows.

    Returns doc_id, size (UTF-8 bytes and one more, for a separator), text_crc32,
    shard and slot, the row's place in its shard, gapless from 0.

    Documents of equal text form a group and stay together, except that a
    group with more than half a shard's share of any measure is dealt in
    parts by doc_id. Groups above a ``BUNDLES``-th of a measure are packed one
    by one. There can only be three times ``BUNDLES`` of them; all others are
    packed in ``BUNDLES`` bundles by a hash of the text, so what the packing
    handles is bounded for any input.

    A null text counts as a group of its own with no bytes; empty texts are
    another. Repeated rows get slots of their own. An empty table gives no rows.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id",
        (F.octet_length(binary) + 1).cast("long").alias("size"),
        word_count(F.col("text")).alias("_words"),
        F.crc32(binary).alias("text_crc32"),
        F.xxhash64("text").alias("_group"),
    )
    rows = materialized(sized)
    total = rows.agg(F.sum("size"), F.sum("_words"), F.count(F.lit(1))).first()
    measures = [F.sum("size").alias("b"), F.sum("_words").alias("w"), F.count(F.lit(1)).alias("r")]
    limits = [max(1, t or 0) / BUNDLES for t in total]
    large = (
        rows.groupBy("_group").agg(*measures)
        .where((F.col("b") > limits[0]) | (F.col("w") > limits[1]) | (F.col("r") > limits[2]))
        .withColumn("_parts", F.ceil(F.greatest(*[F.col(c) * (2 * shards) / max(1, t or 0) for c, t in zip("bwr", total)])).cast("int"))
        .select("_group", "_parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("_parts", F.lit(1))).cast("int")
    keyed = rows.join(F.broadcast(large), "_group", "left").withColumn(
        "_unit", F.when(F.col("_parts").isNotNull(), F.struct(F.col("_group").alias("k"), part.alias("p")))
        .otherwise(F.struct(F.pmod("_group", F.lit(BUNDLES)).alias("k"), F.lit(-1).alias("p")))
    )
    units = keyed.groupBy("_unit").agg(*measures).select("_unit.*", "b", "w", "r").orderBy("k", "p").toPandas()
    sizes = units[["b", "w", "r"]].to_numpy(float).reshape(-1, 3)
    units["shard"] = even_out(sizes[:, 0], pack_vectors(sizes, shards), shards)
    plan = docs.sparkSession.createDataFrame(
        list(zip(units.k.tolist(), units.p.tolist(), units.shard.tolist())), "k long, p int, shard int"
    ).select(F.struct("k", "p").alias("_unit"), "shard")
    placed = keyed.join(F.broadcast(plan), "_unit").withColumn("_one", F.lit(1))
    return running_total(placed, "shard", "_one", ["doc_id", "text_crc32"], bucket_count(total[2]), "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
