"""How chosen entities are connected: shortest chains of trace ids seen together.

A search spreads from all chosen entities at once, one step per round, over the
lists that trace ids share; no pair of trace ids is built and no distance between
other entities is kept. Two searches meet halfway, so each covers half the
distance only. Which entities are connected at all is known beforehand from the
station clusters, and an entity stops searching once it has met all in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.joins import bounded_broadcast
from logweave.functions.payload import trace_hash
from logweave.functions.tokens import distinct_tokens
from logweave.operators.graph import station_clusters
from logweave.operators.metromap import cluster_edges
from logweave.session import materialized


def _meetings(last: DataFrame, before: DataFrame, wanted: DataFrame, step: int) -> DataFrame:
    """(a, b, hops, node): for each wanted pair whose searches meet now, where and after how many edges in all.

    A node reached by several searches is reduced to the list of them, and each
    distinct list is looked at once, however many nodes share it.
    """
    here = last.withColumn("step", F.lit(step)).unionByName(before.withColumn("step", F.lit(step - 1)))
    lists = here.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("source", "step"))).alias("met")).where(F.size("met") > 1)
    lists = lists.groupBy("met").agg(F.min("node").alias("node"))
    pairs = lists.select("node", "met", F.explode("met").alias("x")).select("node", "x", F.explode("met").alias("y")).where("x.source < y.source")
    met = pairs.select(F.col("x.source").alias("a"), F.col("y.source").alias("b"), (F.col("x.step") + F.col("y.step")).alias("hops"), "node", F.col("x.step").alias("steps_a"))
    nearest = met.join(bounded_broadcast(wanted), ["a", "b"]).groupBy("a", "b").agg(F.min(F.struct("hops", "node", "steps_a")).alias("m"))
    return nearest.select("a", "b", "m.*")


def _chains(found: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(a, b, hops, path): both halves of each meeting traced back to where they began, one step per round."""
    ends = found.select("a", "b", "hops", "node", "steps_a", F.explode(F.array("a", "b")).alias("source"))
    steps = F.when(F.col("source") == F.col("a"), F.col("steps_a")).otherwise(F.col("hops") - F.col("steps_a"))
    legs = ends.select("node", "source", steps.alias("steps"), F.array("node").alias("path")).distinct()
    for step in range(len(levels) - 1, 0, -1):
        legs = materialized(legs.withColumn("_at", F.col("path")[0]))
        wanted = bounded_broadcast(legs.where(F.col("steps") >= step).select("source", F.col("_at").alias("node")).distinct())
        back = levels[step].join(wanted, ["source", "node"]).select("source", F.col("node").alias("_at"), "parent")
        longer = F.when(F.col("parent").isNull(), F.col("path")).otherwise(F.concat(F.array("parent"), "path"))
        legs = legs.join(back, ["source", "_at"], "left").select("node", "source", "steps", longer.alias("path"))
    legs = materialized(legs)
    from_a, from_b = (legs.select("node", F.col("source").alias(end), F.col("path").alias(f"_{end}")) for end in ("a", "b"))
    both = found.join(from_a, ["node", "a"]).join(from_b, ["node", "b"])
    rest = F.slice(F.reverse("_b"), F.lit(2), F.size("_b"))
    return both.select("a", "b", "hops", F.concat("_a", rest).alias("path"))


def trace_connections(log: DataFrame, chosen: DataFrame) -> DataFrame:
    """(a, b, hops, path) for every two of the ``chosen`` trace_ids, a < b, that a chain of lists in ``log`` connects.

    ``path`` holds the ``hops`` + 1 trace ids of a shortest chain from a to b.
    """
    # Stored before any filter, which would otherwise parse the payloads of a log still to be built once more.
    texts = materialized(log.select("trace_ids").distinct())
    lists = materialized(texts.select(F.sort_array(distinct_tokens(F.col("trace_ids"))).alias("_t")).where(F.size("_t") > 1).distinct())
    members = materialized(lists.select(F.md5(F.array_join("_t", " ")).alias("list"), F.explode("_t").alias("node")))
    clusters = station_clusters(cluster_edges(lists.select(F.array_join("_t", " ").alias("trace_ids"))))
    placed = materialized(clusters.join(bounded_broadcast(chosen.select("trace_id").distinct()), "trace_id"))
    a, b = placed.select(F.col("trace_id").alias("a"), "cluster_id"), placed.select(F.col("trace_id").alias("b"), "cluster_id")
    wanted = materialized(a.join(b, "cluster_id").where("a < b").select("a", "b"))

    start = wanted.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    levels = [materialized(start.select(F.col("node").alias("source"), "node", F.lit(None).cast("string").alias("parent")))]
    seen, found = None, None
    while wanted.limit(1).count():
        searching = bounded_broadcast(wanted.select(F.explode(F.array("a", "b")).alias("source")).distinct())
        # A list that the last step came through holds nothing new for this one.
        entered = levels[-1].join(searching, "source").join(members, "node").groupBy("source", "list").agg(F.min("node").alias("parent"))
        if seen is not None:
            entered = entered.join(seen, ["source", "list"], "left_anti")
        entered = materialized(entered)
        reached = entered.join(members, "list").groupBy("source", "node").agg(F.min("parent").alias("parent"))
        levels.append(materialized(reached.join(levels[-1], ["source", "node"], "left_anti")))
        seen = entered.select("source", "list")
        met = materialized(_meetings(levels[-1], levels[-2], wanted, len(levels) - 1))
        found = met if found is None else found.unionByName(met)
        wanted = materialized(wanted.join(met, ["a", "b"], "left_anti"))
    if found is None:
        return wanted.select("a", "b", F.lit(0).alias("hops"), F.array("a").alias("path"))
    return _chains(found, levels)


def watched_connections(log: DataFrame, watch: DataFrame) -> DataFrame:
    """(identifier_a, identifier_b, hops, path) for every two watched identifiers that a chain connects.

    Identifiers are compared as exact text, and ``path`` runs from identifier_a to identifier_b.
    """
    watched = watch.select("identifier", trace_hash(F.col("identifier")).alias("trace_id")).distinct()
    chains = trace_connections(log, watched)
    both_ways = chains.unionByName(chains.select(F.col("b").alias("a"), F.col("a").alias("b"), "hops", F.reverse("path").alias("path")))
    first, second = (watched.select(F.col("identifier").alias(f"identifier_{x}"), F.col("trace_id").alias(x)) for x in ("a", "b"))
    named = both_ways.join(bounded_broadcast(first), "a").join(bounded_broadcast(second), "b").where("identifier_a < identifier_b")
    return named.select("identifier_a", "identifier_b", F.col("hops").cast("int").alias("hops"), "path")
