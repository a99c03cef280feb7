"""Exact near-duplicate groups: a Jaccard join on word n-grams with rare-first prefixes.

Two texts are near copies if their sets of ``n``-word shingles have a Jaccard
similarity of at least ``percent`` / 100. Then each shares most of its shingles,
so the rarest few of one text, its prefix, must meet the prefix of the other.
With the rarest shingles first, prefixes are made of shingles that occur once in
the corpus, unless a text really has near copies.

The steps, each over all documents:

1. ``profiles``: the size of each text's set, and a hash of the whole set. Texts
   with equal sets are one *text* from here on, so copies cost nothing more.
2. ``shared_shingles``: the number of texts that hold each shingle. Shingles travel
   packed by hash range, eight bytes each, and only those held by more than one
   text come back. The few most common ones, known from the first step, stay out of
   this: they are last in the order, and ``common_rows`` adds them to the
   texts that have too few others to fill their prefix.
3. ``prefixes`` ranks each text's shingles by that count and keeps its prefix.
4. ``candidate_groups``: texts whose prefixes meet, directly or through others.
5. ``links``: within such a group, :func:`similar_pairs` finds the true links.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.joins import bounded_broadcast
from logweave.llm.arrow_text import lower_ascii, mixed, text_slices, words
from logweave.session import materialized
from logweave.operators.graph import connected_components

# Shingles that one task counts, and texts that one task compares, at a time.
RANGE_SHINGLES, BLOCK_TEXTS = 2_000_000, 2_000

# A shingle is common if it makes up this share of all; so there are at most twice its inverse of them.
COMMON_SHARE = 2e-5

# Stands for the number of texts that hold a common shingle.
MANY = 1 << 62

# Ranges of the rare-first order in which the suffix filter counts shingles.
SUFFIX_RANGES = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Each document's distinct shingles as sorted 64-bit hashes; A to Z count as lower case.

    A text of fewer than ``n`` words is one shingle, and one of no words has none.
    """
    word, first = words(lower_ascii(data), offsets)
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(word) - n + 1), np.uint64)
    for k in range(n):
        runs += word[k : k + len(runs)] * factors[k]
    runs = mixed(runs)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= n:
            out.append(np.unique(runs[a : b - n + 1]))
        elif b > a:
            out.append(mixed((word[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = mixed(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def profiles(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, n_shingles, text_key, common) per document; some rows list shingles that are common nearby, with their uses."""
    common_type = pa.list_(pa.struct([("shingle", pa.int64()), ("uses", pa.int64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch, "text"):
                sets = shingle_sets(data, offsets, n)
                found, uses = np.unique(np.concatenate(sets), return_counts=True)
                often = uses >= max(2, COMMON_SHARE * uses.sum() / 2)
                common = [{"shingle": int(s), "uses": int(u)} for s, u in zip(found[often].view(np.int64), uses[often])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end], pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64()),
                        pa.array([common] + [None] * (end - row - 1), common_type),
                    ],
                    ["doc_id", "n_shingles", "text_key", "common"],
                )

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_shingles long, text_key long, common array<struct<shingle:long,uses:long>>")


def common_shingles(every: DataFrame, total: int) -> np.ndarray:
    """The common shingles of all :func:`profiles`, in order."""
    found = every.select(F.inline("common")).groupBy("shingle").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= max(2, COMMON_SHARE * total / 2))
    return np.sort(found.select("shingle").toArrow().column("shingle").to_numpy().view(np.uint64))


def is_common(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(shingles), bool)
    return common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles


def prefix_length(size: int, percent: int) -> int:
    """Shingles in the prefix of a text: so many that those left are fewer than any near copy shares."""
    return size - -(-percent * size // 100) + 1


def common_rows(docs: DataFrame, n: int, percent: int, common: Broadcast) -> DataFrame:
    """Rows like those of :func:`shared_shingles` for the common shingles in the prefixes of texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text"):
                rows = []
                for shingles in shingle_sets(data, offsets, n):
                    often = shingles[is_common(shingles, common.value)]
                    room = prefix_length(len(shingles), percent) - (len(shingles) - len(often)) if len(often) else 0
                    rows += [(set_hash(shingles), len(shingles), len(often), s, MANY) for s in often[: max(0, room)].view(np.int64).tolist()]
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in SHARED.split(", ")])

    return docs.select("text").mapInArrow(read, SHARED).distinct()


SHARED = "text_key long, n_shingles long, n_common long, shingle long, texts long"


def shared_shingles(docs: DataFrame, n: int, ranges: int, common: Broadcast) -> DataFrame:
    """(text_key, n_shingles, n_common, shingle, texts) for every shingle, except common ones, that more than one text holds."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch, "text"):
                sets = {set_hash(s): s for s in shingle_sets(data, offsets, n) if len(s)}
                if not sets:
                    continue
                keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()], np.int64)
                held = [s[~is_common(s, common.value)] for s in sets.values()]
                often, every = sizes - [len(s) for s in held], np.concatenate(held)
                at = (((every >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int32)
                order = np.argsort(at, kind="stable")
                every, owner = every[order], np.repeat(np.arange(len(keys)), sizes - often)[order]
                cuts = np.searchsorted(at[order], np.arange(ranges + 1))
                rows = []
                for r in np.flatnonzero(np.diff(cuts)):
                    here, counts = np.unique(owner[cuts[r] : cuts[r + 1]], return_counts=True)
                    rows.append((r, keys[here].tobytes(), sizes[here].tobytes(), often[here].tobytes(), counts.astype(np.int64).tobytes(), every[cuts[r] : cuts[r + 1]].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, [pa.int32()] + [pa.binary()] * 5)], ["part", "keys", "sizes", "often", "counts", "shingles"]
                )

    def count(table: pa.Table) -> pa.Table:
        keys, sizes, often, counts, shingles = (
            np.frombuffer(b"".join(x.as_py() for x in table.column(c)), np.uint64 if c == "shingles" else np.int64)
            for c in ("keys", "sizes", "often", "counts", "shingles")
        )
        owner = np.repeat(np.arange(len(keys)), counts)
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        again = shingles[1:] == shingles[:-1]
        more = np.append(again, False) | np.append(False, again)
        shingles, owner = shingles[more], owner[more]
        # The same text may come from several tasks.
        order = np.lexsort((keys[owner], shingles))
        shingles, owner = shingles[order], owner[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (keys[owner[1:]] != keys[owner[:-1]])
        shingles, owner = shingles[new], owner[new]
        _, place, texts = np.unique(shingles, return_inverse=True, return_counts=True)
        texts = texts[place]
        keep = texts > 1
        return pa.table(
            {"text_key": keys[owner[keep]], "n_shingles": sizes[owner[keep]], "n_common": often[owner[keep]], "shingle": shingles[keep].view(np.int64), "texts": texts[keep].astype(np.int64)}
        )

    dealt = docs.select("text").mapInArrow(deal, "part int, keys binary, sizes binary, often binary, counts binary, shingles binary")
    return dealt.groupBy("part").applyInArrow(count, SHARED)


def least_overlap(size: Column, percent: int) -> Column:
    """How many of its shingles a text shares at least with any near copy."""
    return F.ceil(size * percent / 100).cast("long")


def prefixes(shared: DataFrame, percent: int) -> DataFrame:
    """(text_key, n_shingles, shingle): those in a text's prefix that other texts hold.

    Shingles of one text alone come first in the rare-first order and take up
    the prefix; no other text can meet them there.
    """
    text = Window.partitionBy("text_key")
    ranked = shared.withColumn("_shared", F.count(F.when(F.col("texts") < MANY, True)).over(text) + F.col("n_common")).withColumn(
        "_rank", F.row_number().over(text.orderBy("texts", "shingle"))
    )
    length = F.col("n_shingles") - least_overlap(F.col("n_shingles"), percent) + 1
    return ranked.where(F.col("_rank") <= length - (F.col("n_shingles") - F.col("_shared"))).select("text_key", "n_shingles", "shingle")


def candidate_groups(prefix: DataFrame, percent: int) -> DataFrame:
    """(node, component): texts joined by prefix shingles and similar sizes, directly or through others.

    Sizes are cut into bands as wide as near copies can differ, and a text
    also meets the next band. Each text is tied to the smallest key among those
    that share its shingle and band: one aggregation, and no pairs.
    """
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)))
    placed = prefix.select("text_key", "shingle", F.explode(F.array(band, band + 1)).alias("band"))
    least = placed.groupBy("shingle", "band").agg(F.min("text_key").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    edges = placed.join(least, ["shingle", "band"]).where(F.col("text_key") != F.col("dst"))
    return connected_components(edges.select(F.col("text_key").alias("src"), "dst").distinct())


def similar_pairs(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between ``sets`` that join the same groups as all links would.

    The prefix join on these sets alone, in their own rare-first order. A pair
    that earlier links already join is not looked at again; any other pair with a
    common prefix shingle passes the length, positional and suffix filters
    or is dropped, and is then verified once. If there are two ``blocks``, only
    pairs between them count.
    """
    sizes = np.array([len(s) for s in sets])
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    counts = np.bincount(token)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    ordered = [np.sort(r) for r in np.split(rank[token], np.cumsum(sizes)[:-1])]
    common = int((counts == 1).sum())  # ranks below are in one set only
    cuts = common + (len(values) - common) * np.arange(SUFFIX_RANGES + 1) // SUFFIX_RANGES
    cuts[0] = 0
    spread = np.array([np.diff(np.searchsorted(o, cuts)) for o in ordered])
    group = np.arange(len(sets))
    two = len(np.unique(blocks)) > 1
    postings: dict[int, tuple[array, array]] = defaultdict(lambda: (array("q"), array("q")))
    # Texts with few shingles of their own first: an original comes before its edited copies.
    own = np.array([np.searchsorted(o, common) for o in ordered])
    for x in np.lexsort((np.arange(len(sets)), own)):
        size = int(sizes[x])
        prefix = ordered[x][: prefix_length(size, percent)]
        met, bound = [], []
        for i in range(int(own[x]), len(prefix)):
            texts, places = postings[int(prefix[i])]
            if texts:
                y = np.array(texts)
                met.append(y)
                bound.append(np.minimum(size - i, sizes[y] - np.array(places)))
            texts.append(x)
            places.append(i)
        if not met:
            continue
        y, at = np.unique(np.concatenate(met), return_index=True)  # the first common shingle of each
        bound = np.concatenate(bound)[at]
        need = -(-percent * (size + sizes[y]) // (100 + percent))
        fits = (group[y] != group[x]) & (100 * np.minimum(size, sizes[y]) >= percent * np.maximum(size, sizes[y])) & (bound >= need)
        if two:
            fits &= blocks[y] != blocks[x]
        y, need = y[fits], need[fits]
        if len(y):
            near = np.abs(spread[y] - spread[x]).sum(axis=1) <= size + sizes[y] - 2 * need
            y, need = y[near], need[near]
        inside = np.zeros(len(values), bool) if len(y) else None
        if inside is not None:
            inside[ordered[x]] = True
        for other, least in zip(y, need):
            if group[other] != group[x] and int(inside[ordered[other]].sum()) >= least:
                group[group == group[other]] = group[x]
                yield int(x), int(other)


def links(docs: DataFrame, texts: DataFrame, groups: DataFrame, n: int, percent: int) -> DataFrame:
    """(src, dst): links between the documents that stand for each text, enough to join every group.

    Groups travel with their texts. Small groups share tasks; a group of more
    than ``BLOCK_TEXTS`` is cut into blocks, and each task compares two of them.
    """
    known = groups.join(texts, groups.node == texts.text_key)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("_n"))
    tasks = max(1, groups.count() // BLOCK_TEXTS * 4)
    blocks = F.ceil(F.col("_n") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("text_key"), F.col("_blocks")).cast("int")
    chosen = known.join(sizes, "component").withColumn("_blocks", blocks).select(
        F.col("doc").alias("doc_id"), "text_key", "_blocks", block.alias("block"),
        F.when(F.col("_blocks") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))).alias("cell"),
    )
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    placed = (
        docs.select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id").withColumn("_other", other)
        .select("doc_id", "text", "text_key", "cell", "_blocks", "block", F.least("block", "_other").alias("a"), F.greatest("block", "_other").alias("b"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, sets, own = [], [], []
        for batch in table.combine_chunks().to_batches():
            keys, docs_, blocks_ = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("text_key", "doc_id", "block"))
            for row, _, data, offsets in text_slices(batch, "text"):
                for k, found in enumerate(shingle_sets(data, offsets, n), row):
                    if set_hash(found) == keys[k]:  # another text may have the same doc_id
                        ids.append(docs_[k])
                        sets.append(found)
                        own.append(blocks_[k])
        pairs = [(ids[x], ids[y]) for x, y in similar_pairs(sets, np.array(own), percent)] if sets else []
        src, dst = zip(*pairs) if pairs else ([], [])
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return placed.groupBy("cell", "_blocks", "a", "b").applyInArrow(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the document's own
    included. No link is lost and none is guessed: a candidate is verified on
    whole texts. Shingles and sets are told apart by 64-bit hashes.

    Null texts and texts without words have no shingles and stay alone. Repeated
    rows have equal sets and so one component. An empty table gives no rows;
    other columns are ignored.
    """
    every = materialized(profiles(docs, n))
    total = every.agg(F.sum("n_shingles")).first()[0] or 0
    texts = every.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc_id").alias("doc"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(every, total))
    shared = shared_shingles(docs, n, 1 + total // RANGE_SHINGLES, common)
    if len(common.value):
        shared = shared.unionByName(common_rows(docs, n, percent, common))
    prefix = materialized(prefixes(shared, percent))
    joined = connected_components(links(docs, texts, materialized(candidate_groups(prefix, percent)), n, percent))
    named = texts.join(joined, texts.doc == joined.node, "left").select(
        F.col("text_key").alias("_key"), F.coalesce("component", "doc").alias("_component")
    )
    alone = F.col("n_shingles") == 0
    return every.drop("common").join(named, (F.col("text_key") == F.col("_key")) & ~alone, "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("_component")).alias("component_id")
    )
