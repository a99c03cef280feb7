"""Mixing sources to target weights, as one deterministic draw of fixed-length blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.numbering import bucket_count, running_total
from logweave.session import materialized

# A word and the white space before it.
WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"

# Blocks that a source's target comes to at least; a small source has shorter blocks for it.
LEAST_BLOCKS = 4

# Swap rounds of a pseudorandom permutation.
ROUNDS = 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.length(F.regexp_replace(F.trim(spaced), "[^ ]+ *", "w")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) from (source, source_size).

    Sources in code point order, null last, take the ``weights`` in turn and
    divide ``share`` of all words by them. No target exceeds ``most`` times its
    source's size; what that frees is divided again by weight. The fixed point
    is ``min(most * size, level * weight)``: with the sources sorted by
    ``most * size / weight``, the level is that of the first one it doesn't cap.
    The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumn(
        "_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    )
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_full", "source_no")
    capped = ranked.withColumn("_cap", F.lit(float(most)) * F.col("source_size")).withColumn("_full", F.col("_cap") / F.col("_w"))
    capped = (
        capped.withColumn("_spent", F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("_open", F.sum("_w").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("_all", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("_level", (F.col("_all") - F.col("_spent")) / F.col("_open"))
    )
    level = F.min(F.when(F.col("_full") >= F.col("_level"), F.struct("_full", "source_no", "_level"))).over(everything)
    return capped.withColumn("_found", level).select(
        "source",
        "source_no",
        "source_size",
        F.least(F.col("_cap"), F.coalesce(F.col("_found._level") * F.col("_w"), F.col("_cap"))).alias("target"),
    )


def permuted(index: Column, size: Column, *key: Column | int) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``size - 1``.

    A swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012): each round
    pairs every place with another one and a hash of the pair decides whether
    the two swap. It is one-to-one for any size, so no table of places is kept.
    """
    keys = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - at, size)
        return F.when(F.xxhash64(turn, F.greatest(at, partner), *keys) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap)


def drawn_blocks(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """(source_no, block, epoch, shard, slot): every block that the mix takes.

    A source's target is a whole number of its blocks, at least one. Dealing the slots of all
    sources over the output by one permutation draws each output shard's
    source counts from the multinomial distribution, given those totals. The
    ``k``-th slot of a source takes the ``k``-th index of a permutation of its
    blocks; after the last block a new permutation begins.
    """
    everything = Window.partitionBy()
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        sources.where("source_size > 0 and target > 0")
        .withColumn("_blocks", F.ceil(F.col("source_size") / F.col("_length")))
        .withColumn("_slots", F.greatest(F.lit(1), F.round(F.col("target") / F.col("source_size") * F.col("_blocks"))).cast("long"))
        .withColumn("_first", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
        .withColumn("_total", F.sum("_slots").over(everything))
    )
    # A large source's slots are made in runs, so that no task makes them all. The number of
    # partitions is given, as adaptive execution would merge them by the runs' own small size.
    run = 10_000
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = quotas.withColumn("_run", F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / run))))
    runs = runs.repartition(tasks, "source_no", "_run")
    slots = runs.withColumn(
        "_k", F.explode(F.sequence(F.col("_run") * run, F.least((F.col("_run") + 1) * run, F.col("_slots")) - 1))
    )
    epoch = F.floor(F.col("_k") / F.col("_blocks"))
    place = permuted(F.col("_first") + F.col("_k"), F.col("_total"), seed)
    return slots.select(
        "source_no",
        permuted(F.col("_k") % F.col("_blocks"), F.col("_blocks"), seed, F.col("source_no"), epoch).alias("block"),
        epoch.alias("epoch"),
        F.floor(place / shard_blocks).alias("shard"),
        (place % shard_blocks).alias("slot"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.0,
    most: float = 3.0,
    block_words: int = 64,
    shard_blocks: int = 4096,
    seed: int = 17,
    texts: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Draw a mix of ``docs`` (doc_id, text, source) whose sources have the weights asked for.

    Each source's words, its documents in a fixed pseudorandom order, form a
    stream that is cut into blocks of ``block_words``, or shorter ones if its
    target is less than a few of those. :func:`drawn_blocks` says
    which blocks the mix takes, and a join by block index brings the pieces of
    documents in them. One row per piece: row (a number of the input row), doc_id, source, size (the document's
    words), source_size, target, words (in this piece), and epoch, shard and
    slot, null for a piece that the mix doesn't take. With ``texts``, also the
    piece's text, without the white space after its last word. ``carry`` names
    more columns of ``docs`` to keep.

    A text without words, or null, gives one row with 0 words. Null sources
    count as one source. Repeated rows are documents of their own. The draw
    depends on the rows and the ``seed`` alone. Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", "text", *carry, word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    if not texts:  # count the words once, as several steps need them
        sized = materialized(sized.drop("text"))
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    buckets = bucket_count(sized.count())
    shorter = F.greatest(F.lit(1), F.floor(F.col("target") / LEAST_BLOCKS))
    sources = source_targets(per_source.drop("_docs"), weights, share, most).withColumn("_length", F.least(F.lit(block_words), shorter).cast("long"))
    known = sources.withColumnRenamed("source", "_source")
    placed = running_total(
        sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
        "source_no", "size", ["doc_id", "size"], buckets, "_start",
    )
    first = F.floor(F.col("_start") / F.col("_length"))
    last = F.floor((F.col("_start") + F.greatest(F.col("size"), F.lit(1)) - 1) / F.col("_length"))

    def piece(block: Column) -> Column:
        begin = F.greatest(block * F.col("_length"), F.col("_start")) - F.col("_start")
        end = F.least((block + 1) * F.col("_length"), F.col("_start") + F.col("size")) - F.col("_start")
        parts = [block.alias("block"), (end - begin).alias("words")]
        if texts:
            parts.append(F.array_join(F.slice("_words", (begin + 1).cast("int"), (end - begin).cast("int")), "").alias("text"))
        return F.struct(*parts)

    if texts:
        placed = placed.withColumn("_words", F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)))
    pieces = placed.select(
        "doc_id", "source", *carry, "source_no", "size", "source_size", "target", "row",
        F.explode(F.transform(F.sequence(first, last), piece)).alias("_piece"),
    ).select("*", "_piece.*").drop("_piece")
    # The blocks grow with the corpus, which Spark's size estimate misses: never broadcast them.
    drawn = drawn_blocks(sources, shard_blocks, seed).hint("merge")
    return pieces.join(drawn, ["source_no", "block"], "left")


def words_taken(mix: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document a mix takes."""
    return mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum(F.when(F.col("epoch").isNotNull(), F.col("words")).otherwise(0)).cast("long").alias("taken")
    ).select("doc_id", "size", "source_size", "target", "taken")
