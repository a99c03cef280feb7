"""Nearest neighbours through learned partitions of a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.network import TwoLayerNetwork

# Vectors and queries that one task compares at a time.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 1_024


class Router(NamedTuple):
    """The classifier that names a vector's partition, and how many partitions a query visits."""

    network: TwoLayerNetwork
    visits: int
    recall: float


def nearest(x: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Rows of ``x`` nearest to each of ``queries`` (row numbers), without itself."""
    d = (x**2).sum(axis=1)[None] - 2 * x[queries] @ x.T
    d[np.arange(len(queries)), queries] = np.inf
    k = min(k, len(x) - 1)
    return np.argpartition(d, k - 1, axis=1)[:, :k] if k else np.zeros((len(queries), 0), int)


def balanced_partition(graph: np.ndarray, parts: int, start: np.ndarray, sweeps: int = 12, slack: float = 1.1) -> np.ndarray:
    """A part for each node of a neighbour graph: few edges cut, no part above ``slack`` times its share.

    From ``start``, each node in turn moves to the part of most of its
    neighbours that has room.
    """
    part, limit = start.copy(), int(np.ceil(len(graph) / parts * slack))
    size = np.bincount(part, minlength=parts)
    back: list[list[int]] = [[] for _ in graph]
    for a, near in enumerate(graph):
        for b in near:
            back[b].append(a)
    links = [np.concatenate([near, np.array(b, int)]) for near, b in zip(graph, back)]
    for _ in range(sweeps):
        moved = 0
        for a, near in enumerate(links):
            votes = np.bincount(part[near], minlength=parts).astype(float)
            votes[size >= limit] = -1
            own = part[a]
            votes[own] = (part[near] == own).sum() + 0.5
            to = int(votes.argmax())
            if to != own:
                size[own] -= 1
                size[to] += 1
                part[a] = to
                moved += 1
        if not moved:
            break
    return part


def train_router(x: np.ndarray, parts: int, k: int, wanted: float) -> Router:
    """Partition the sample's neighbour graph, learn to name the parts, and measure the visits needed.

    Recall is measured against brute force within the sample, where neighbours
    lie further apart than among all rows and are harder to find.
    """
    everyone = np.arange(len(x))
    graph = np.concatenate([nearest(x, everyone[i : i + 512], 10) for i in range(0, len(x), 512)])
    line = np.argsort(np.argsort(x @ np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][0]))
    part = balanced_partition(graph, parts, line * parts // len(x))
    network = TwoLayerNetwork(x.shape[1], 64, parts)
    network.fit(x, part, epochs=25)
    likely = np.argsort(-network.logits(x), axis=1)
    asked = everyone[:: max(1, len(x) // 500)]
    home = likely[nearest(x, asked, k)][:, :, 0]
    recall = 0.0
    for visits in range(1, parts + 1):
        recall = float((home[:, :, None] == likely[asked, None, :visits]).any(axis=2).mean()) if home.size else 1.0
        if recall >= wanted:
            break
    return Router(network, visits, recall)


def usable(vector: Column) -> Column:
    """Not null or empty, every component a finite number, and not all of them 0."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda c: c != 0), F.lit(False))


def search_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, sample: int = 4096, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest rows found for each query among ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision; ties go to the smaller vec_id, and a row is never its own
    neighbour. A bounded ``sample`` of vectors, by a hash of the id, trains the
    :class:`Router`. Every row is then indexed under its most probable partition,
    and each query visits as many partitions as the sample needs to reach
    ``recall``. The number of partitions grows with the fourth root of the rows.

    Rows within a partition are compared in blocks, so that no task depends on
    a partition's size. Rows that aren't :func:`usable`, or whose length isn't
    the most common one, take no part. Rows that repeat a vec_id are candidates
    for each other's neighbours only under another vec_id.
    """
    spark = vectors.sparkSession
    fit = vectors.select("vec_id", "embedding", is_query.alias("_query")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    widths = fit.groupBy(F.size("embedding").alias("w")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("w")).limit(1).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not widths:
        return spark.createDataFrame([], schema)
    width, rows = widths[0]
    fit = fit.where(F.size("embedding") == width)
    chosen = fit.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    x = np.unique(np.array([r.embedding for r in chosen], float), axis=0)
    x = x[np.random.default_rng(11).permutation(len(x))]
    parts = max(1, min(round(rows**0.25), len(x) // 64))
    router = train_router(x, parts, k, recall) if parts > 1 else None
    model = spark.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        router = model.value
        for batch in batches:
            if not len(batch):
                continue
            order = np.zeros((len(batch), 1), np.int32)
            if router:
                points = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
                order = np.argsort(-router.network.logits(points), axis=1)[:, : router.visits].astype(np.int32)
            own = pa.array(order[:, 0], pa.int32())
            visits = pa.array(list(order), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, own, visits], ["vec_id", "embedding", "is_query", "part", "visits"])

    routed = fit.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce("_query", F.lit(False)).alias("is_query")
    ).mapInArrow(route, "vec_id long, embedding array<double>, is_query boolean, part int, visits array<int>")
    asked = routed.where("is_query").select("vec_id", "embedding", F.explode("visits").alias("part"))
    indexed = routed.select("vec_id", "embedding", "part")
    blocks = {r.part: -(-r.n // BLOCK_ROWS) for r in indexed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    turns = {r.part: -(-r.n // BLOCK_QUERIES) for r in asked.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}

    def grid(counts: dict[int, int]) -> Column:
        return F.element_at(F.lit([counts.get(p, 1) for p in range(max(1, parts))]), F.col("part") + 1)

    own_block, own_turn = F.pmod(F.xxhash64("vec_id"), grid(blocks)).cast("int"), F.pmod(F.xxhash64("vec_id"), grid(turns)).cast("int")
    left = asked.withColumn("turn", own_turn).withColumn("block", F.explode(F.sequence(F.lit(0), grid(blocks) - 1)))
    right = indexed.withColumn("block", own_block).withColumn("turn", F.explode(F.sequence(F.lit(0), grid(turns) - 1)))

    def compare(queries: pa.Table, points: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(points):
            ids = points.column("vec_id").to_numpy()
            x, q = (t.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for t in (points, queries))
            norms = (x**2).sum(axis=1)
            for i, query in enumerate(queries.column("vec_id").to_numpy()):
                rough = norms - 2 * (x @ q[i])
                rough[ids == query] = np.inf
                # Rounding may blur the last places: keep all that could belong there.
                last = np.partition(rough, min(k, len(x)) - 1)[min(k, len(x)) - 1]
                near = np.flatnonzero((rough <= last + 1e-9 * (abs(last) + norms.max())) & (rough < np.inf))
                exact = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
                for j in np.lexsort((ids[near], exact))[:k]:
                    out.append((query, ids[near[j]], exact[j]))
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    key = ["part", "block", "turn"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
