"""Analysis of the station graph: trace ids joined by co-occurrence.

Nodes are tokens that occur in a stored list together with another token; an
undirected edge joins every pair seen together (see
:func:`logweave.operators.metromap.cooccurrence_edges`). Iterative algorithms
run one DataFrame join and aggregation per round on the executors; only a
change count reaches the driver, and each round is checkpointed to the
shared folder so lineage stays short and a lost executor recomputes one round.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.joins import bounded_broadcast
from logweave.functions.pairs import pairs_in_lists
from logweave.functions.sequence import running_sum
from logweave.operators.cliques import Cliques, as_cliques
from logweave.session import materialized


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed (node, nbr) rows for both directions of each undirected edge."""
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("nbr")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("src").alias("nbr"))
    )


def nodes_of(edges: DataFrame) -> DataFrame:
    return _both_ways(edges).select("node").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node, itself included.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) over edges oriented from
    the larger to the smaller node. Each step is one aggregation per node and
    one join; the edge set only shrinks towards one star per component, whose
    centre is the component's smallest node. Rounds continue until a round
    leaves the edges unchanged, so the result is exact for any chain length.
    """
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    current = materialized(oriented)
    while True:
        both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
        large = (
            both.where(F.col("dst") > F.col("src"))
            .join(low, "src")
            .select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
            .distinct()
        )
        large = materialized(large)
        low_small = large.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("_m"))
        members = large.select("src", F.col("dst").alias("_v")).unionByName(
            large.select("src", F.col("src").alias("_v")).distinct()
        )
        small = (
            members.join(low_small, "src")
            .where(F.col("_v") != F.col("_m"))
            .select(F.col("_v").alias("src"), F.col("_m").alias("dst"))
            .distinct()
        )
        small = materialized(small)
        unchanged = small.count() == current.count() and small.subtract(current).limit(1).count() == 0
        current = small
        if unchanged:
            labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            centres = current.select(F.col("dst").alias("node")).distinct().withColumn("component", F.col("node"))
            return labels.unionByName(centres.join(labels.select("node"), "node", "left_anti"))


def station_degree(edges: DataFrame) -> DataFrame:
    """(trace_id, degree, weighted_degree): distinct neighbours and the sum of ``n_entries``."""
    both = edges.select(F.col("src").alias("trace_id"), "n_entries").unionByName(
        edges.select(F.col("dst").alias("trace_id"), "n_entries")
    )
    return both.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("degree"), F.sum("n_entries").cast("long").alias("weighted_degree")
    )


def station_clusters(edges: DataFrame) -> DataFrame:
    """(trace_id, cluster_id): connected components named by their smallest trace id."""
    return connected_components(edges.select("src", "dst")).select(
        F.col("node").alias("trace_id"), F.col("component").alias("cluster_id")
    )


def station_hops(edges: DataFrame | Cliques, clusters: DataFrame) -> DataFrame:
    """(trace_id, cluster_id, hops): breadth-first distance from the cluster's named station.

    Each round enters the lists of the stations that the last one reached, and reaches
    all others on them. A list of those stations that was entered before was entered
    in the last round, so no earlier one is looked at to tell what is new.
    """
    graph = as_cliques(edges)
    members = graph.members
    named = clusters.where(F.col("trace_id") == F.col("cluster_id")).select("trace_id")
    last = materialized(graph.names.join(named, "trace_id").select("node", F.lit(0).alias("hops")))
    found, before, hops = last, None, 0
    while last.limit(1).count():
        hops += 1
        lists = members.join(bounded_broadcast(last.select("node")), "node").select("group").distinct()
        if before is not None:
            lists = lists.join(bounded_broadcast(before), "group", "left_anti")
        before = materialized(lists)
        near = members.join(bounded_broadcast(before), "group").select("node").distinct()
        last = materialized(near.join(bounded_broadcast(last.select("node")), "node", "left_anti").withColumn("hops", F.lit(hops)))
        found = found.unionByName(last)
    return found.join(graph.names, "node").join(clusters, "trace_id").select("trace_id", "cluster_id", "hops")


def station_triangles(edges: DataFrame | Cliques) -> DataFrame:
    """(trace_id, n_triangles): pairs of a node's neighbours that are adjacent, zero included.

    Each edge is oriented from the endpoint with lower (degree, id) to the
    higher one, which bounds every node's out-degree by the square root of
    twice the edge count. A node's out-neighbours are put together by the lists
    they share with it: those with a common list are adjacent and are counted as
    they stand, and only pairs without one are looked up in the edges.
    """
    from logweave.operators.metromap import number_rows

    graph = as_cliques(edges)
    places = materialized(number_rows(graph.stations.select("node", "degree"), [F.col("degree").asc(), F.col("node").asc()], "place").select("node", "place"))
    lists = graph.members.join(places, "node").groupBy("group").agg(F.sort_array(F.collect_list("place")).alias("stops"))
    shared = pairs_in_lists(lists, "stops", ("group",)).groupBy("src", "dst").agg(F.sort_array(F.collect_list("group")).alias("via"))
    parts = shared.groupBy("src", "via").agg(F.collect_list("dst").alias("ends"))
    around = materialized(parts.groupBy("src").agg(F.collect_list(F.struct("via", "ends")).alias("parts")))

    each = around.select("src", "parts", F.posexplode("parts").alias("at", "part"))
    listed = F.aggregate("parts", F.lit(-1), lambda n, p: n + F.when(F.arrays_overlap(p["via"], F.col("part.via")), F.size(p["ends"])).otherwise(0))
    listed = each.select("src", "part.ends", listed.cast("long").alias("n"))
    # Each triangle has two ends besides src, and both count it.
    at_src = listed.groupBy(F.col("src").alias("place")).agg((F.sum(F.size("ends") * F.col("n")) / 2).cast("long").alias("n"))
    at_ends = listed.select(F.explode("ends").alias("place"), "n")

    apart = F.filter("parts", lambda p, i: (i > F.col("at")) & ~F.arrays_overlap(p["via"], F.col("part.via")))
    open_pairs = each.select("src", "part.ends", F.explode(apart).alias("other")).select("src", F.explode("ends").alias("x"), "other.ends")
    open_pairs = open_pairs.select("src", "x", F.explode("ends").alias("y")).select("src", F.least("x", "y").alias("v"), F.greatest("x", "y").alias("w"))
    known = around.select(F.col("src").alias("v"), F.explode("parts.ends").alias("ends")).select("v", F.explode("ends").alias("w"))
    closed = open_pairs.join(known, ["v", "w"]).select(F.explode(F.array("src", "v", "w")).alias("place"), F.lit(1).cast("long").alias("n"))

    counts = at_src.unionByName(at_ends).unionByName(closed).groupBy("place").agg(F.sum("n").alias("n_triangles"))
    return graph.names.join(places, "node").join(counts, "place", "left").select(
        "trace_id", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles")
    )


def station_centrality(edges: DataFrame | Cliques, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """(trace_id, degree_centrality, pagerank) after ``iterations`` synchronous rounds."""
    graph = as_cliques(edges)
    n = graph.stations.count()
    ranks = graph.stations.withColumn("pr", F.lit(1.0 / max(n, 1)))
    for _ in range(iterations):
        gathered = graph.gathered(ranks, F.col("pr") / F.col("degree"))
        ranks = materialized(graph.stations.join(gathered, "node").select(
            "node", "lists", "degree", (F.lit((1 - damping) / max(n, 1)) + F.lit(damping) * F.col("total")).alias("pr")
        ))
    return ranks.join(graph.names, "node").select(
        "trace_id",
        (F.col("degree") / F.lit(max(n - 1, 1))).alias("degree_centrality"),
        F.col("pr").alias("pagerank"),
    )


def station_communities(edges: DataFrame | Cliques, iterations: int = 5) -> DataFrame:
    """(trace_id, community_id) after synchronous label propagation.

    Each round a node takes the label most common among its neighbours and
    itself (one vote each, previous round's labels); ties go to the smallest.
    Labels are node numbers, which are in the order of the trace ids.
    """
    graph = as_cliques(edges)
    labels = graph.stations.select("node", "lists", F.col("node").alias("label"))
    for i in range(iterations):
        if i == 0:
            # All labels differ and have one vote each: the smallest wins.
            least = graph.members.groupBy("group").agg(F.min("node").alias("label"))
            best = graph.members.join(least, "group").groupBy("node").agg(F.min("label").alias("label"))
        else:
            votes = graph.gathered(labels, F.lit(1).cast("long"), ("label",)).unionByName(labels.select("node", "label", F.lit(1).cast("long").alias("total")))
            tallied = votes.groupBy("node", "label").agg(F.sum("total").alias("_v"))
            best = tallied.groupBy("node").agg(F.min(F.struct(-F.col("_v"), F.col("label"))).alias("_b")).select("node", F.col("_b.label").alias("label"))
        labels = materialized(graph.stations.select("node", "lists").join(best, "node"))
    named = graph.names.select(F.col("node").alias("label"), F.col("trace_id").alias("community_id"))
    return labels.join(graph.names, "node").join(named, "label").select("trace_id", "community_id")


def station_anomalies(edges: DataFrame | Cliques, z: float = 3.0) -> DataFrame:
    """(trace_id, degree, z_score, is_anomaly): degrees more than ``z`` deviations from the mean."""
    graph = as_cliques(edges)
    deg = graph.stations.join(graph.names, "node").select("trace_id", "degree")
    stats = deg.agg(F.avg("degree").alias("m"), F.stddev_pop("degree").alias("s")).first()
    mean = float(stats["m"] or 0.0)
    dev = float(stats["s"] or 0.0)
    score = F.lit(0.0) if dev == 0 else (F.col("degree") - F.lit(mean)) / F.lit(dev)
    return deg.select("trace_id", "degree", score.alias("z_score")).withColumn(
        "is_anomaly", F.abs("z_score") > F.lit(z)
    )


def station_kcore(edges: DataFrame | Cliques) -> DataFrame:
    """(trace_id, core): core numbers by iterated h-index of neighbour estimates.

    Every node starts at its degree; each round its estimate becomes the
    largest h such that at least h neighbours have estimate >= h, capped by
    its current value. The fixpoint is the core number (Lü et al., 2016);
    the h-index is computed by aggregation over distinct neighbour values, so
    a hub's neighbours are never gathered into one list.
    """
    graph = as_cliques(edges)
    est = graph.stations.select("node", "lists", F.col("degree").alias("core"))
    while True:
        per_value = graph.gathered(est, F.lit(1).cast("long"), ("core",)).select("node", F.col("core").alias("_e"), F.col("total").alias("_c"))
        at_least = per_value.withColumn(
            "_ge",
            F.sum("_c").over(
                Window.partitionBy("node").orderBy(F.desc("_e")).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        h = at_least.groupBy("node").agg(F.max(F.least("_e", "_ge")).alias("_h"))
        new = materialized(est.join(h, "node").select("node", "lists", F.least("core", "_h").alias("core"), (F.col("_h") < F.col("core")).alias("_less")))
        est = new.select("node", "lists", "core")
        if new.where("_less").limit(1).count() == 0:
            return est.join(graph.names, "node").select("trace_id", F.col("core").cast("int").alias("core"))


def top_partners(edges: DataFrame, k: int = 5) -> DataFrame:
    """Per station, its ``k`` partners with most shared entries (ties by partner).

    The rank filter is applied per map task before the shuffle, so a hub
    sends only ``k`` rows per task.
    """
    both = edges.select(
        F.col("src").alias("trace_id"), F.col("dst").alias("partner"), "n_entries", "n_lines"
    ).unionByName(edges.select(F.col("dst").alias("trace_id"), F.col("src").alias("partner"), "n_entries", "n_lines"))
    w = Window.partitionBy("trace_id").orderBy(F.desc("n_entries"), F.asc("partner"))
    ranked = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trace_id", F.col("rank").cast("int").alias("rank"), "partner", "n_entries", "n_lines")


def entry_clusters(log_incidence: DataFrame) -> DataFrame:
    """(log_id, cluster_id, n_entries): components of entries linked by shared tokens.

    Components are found among the tokens alone, each entry joining its smallest
    token to its others, and an entry then lies where its smallest token does. So
    a token's many entries never meet in one task, and no pairs of them are built.
    """
    named = log_incidence.where(F.col("log_id").isNotNull())
    entries = materialized(named.groupBy("log_id").agg(F.array_sort(F.collect_set("trace_id")).alias("_t")))
    links = entries.select(F.col("_t")[0].alias("src"), F.explode("_t").alias("dst")).where("src != dst").distinct()
    found = bounded_broadcast(materialized(connected_components(links)))
    placed = entries.select("log_id", F.col("_t")[0].alias("node")).join(found, "node", "left")
    placed = materialized(placed.select("log_id", F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("n_entries"), F.min("log_id").alias("cluster_id"))
    return placed.join(bounded_broadcast(sizes), "component").select("log_id", "cluster_id", "n_entries")


def station_betweenness(edges: DataFrame) -> DataFrame:
    """(trace_id, betweenness): exact, unnormalised betweenness of every node (Brandes, 2001).

    All sources run at once as a level-synchronous search: level ``d + 1``
    holds the (source, node) pairs first reached from level ``d``, with their
    shortest-path counts; a pair already at level ``d`` or ``d - 1`` cannot be
    new, so only the last two levels are consulted. Dependencies then flow
    back one level per round. Work and storage grow with the number of
    (source, node) pairs in the same component, spread over all tasks; every
    level is checkpointed.
    """
    adj = materialized(_both_ways(edges.select("src", "dst")).where(F.col("node") != F.col("nbr")).distinct())
    nodes = adj.select("node").distinct()
    level = materialized(
        nodes.select(F.col("node").alias("s"), F.col("node").alias("v"), F.lit(1.0).alias("sigma"))
    )
    levels = [level]
    previous = None
    while True:
        reached = level.join(adj.select(F.col("node").alias("v"), F.col("nbr").alias("w")), "v")
        counted = reached.groupBy("s", "w").agg(F.sum("sigma").alias("sigma")).withColumnRenamed("w", "v")
        seen = level.select("s", "v")
        if previous is not None:
            seen = seen.unionByName(previous.select("s", "v"))
        new = materialized(counted.join(seen, ["s", "v"], "left_anti"))
        if new.limit(1).count() == 0:
            break
        previous, level = level, new
        levels.append(new)

    deltas = []
    after = None
    for depth in range(len(levels) - 1, 0, -1):
        here = levels[depth]
        if after is None:
            scored = here.withColumn("delta", F.lit(0.0))
        else:
            back = after.select(
                "s", F.col("v").alias("w"), ((1.0 + F.col("delta")) / F.col("sigma")).alias("_coef")
            ).join(adj.select(F.col("node").alias("w"), F.col("nbr").alias("v")), "w")
            summed = back.groupBy("s", "v").agg(F.sum("_coef").alias("_c"))
            scored = here.join(summed, ["s", "v"], "left").select(
                "s", "v", "sigma", (F.col("sigma") * F.coalesce("_c", F.lit(0.0))).alias("delta")
            )
        after = materialized(scored)
        deltas.append(after.select("v", "delta"))
    if not deltas:
        return nodes.select(F.col("node").alias("trace_id"), F.lit(0.0).alias("betweenness"))
    total = deltas[0]
    for d in deltas[1:]:
        total = total.unionByName(d)
    sums = total.groupBy("v").agg((F.sum("delta") / 2.0).alias("betweenness"))
    return nodes.join(sums.withColumnRenamed("v", "node"), "node", "left").select(
        F.col("node").alias("trace_id"), F.coalesce("betweenness", F.lit(0.0)).alias("betweenness")
    )


def _by_levels(tree: DataFrame, max_depth: int, init, combine) -> Iterator[DataFrame]:
    """Bottom-up pass over a rooted forest, one depth level per round.

    ``init(rows)`` gives each node's own value columns; ``combine(rows,
    child_aggregate)`` folds in the aggregate of its children's results.
    """
    done = None
    for depth in range(max_depth, -1, -1):
        rows = init(tree.where(F.col("depth") == depth))
        if done is not None:
            rows = combine(rows, done)
        done = materialized(rows)
        yield done


def bridge_stations(edges: DataFrame, clusters: DataFrame, hops: DataFrame) -> DataFrame:
    """(trace_id, cluster_id, n_parts) for articulation points of the station graph.

    Tarjan and Vishkin's biconnectivity method on the breadth-first spanning
    forest from each cluster's named station: subtree sizes, a preorder
    numbering and the low/high preorder reach of each subtree are computed
    one depth level per round; tree edges are then joined into blocks by two
    local rules and labelled with connected components. A node's removal
    leaves as many parts as there are blocks among its tree edges.
    """
    adj = materialized(_both_ways(edges.select("src", "dst")).where(F.col("node") != F.col("nbr")).distinct())
    depth = hops.select(F.col("trace_id").alias("node"), F.col("hops").alias("depth"))
    up = adj.join(depth, "node").join(depth.select(F.col("node").alias("nbr"), F.col("depth").alias("_nd")), "nbr")
    parents = up.where(F.col("_nd") == F.col("depth") - 1).groupBy("node").agg(F.min("nbr").alias("parent"))
    tree = materialized(depth.join(parents, "node", "left"))
    max_depth = tree.agg(F.max("depth")).first()[0] or 0

    # Subtree sizes, bottom-up.
    sizes = None
    for level in _by_levels(
        tree,
        max_depth,
        lambda rows: rows.select("node", "parent", "depth", F.lit(1).cast("long").alias("nd")),
        lambda rows, below: rows.join(
            below.groupBy(F.col("parent").alias("node")).agg(F.sum("nd").alias("_sub")), "node", "left"
        ).select("node", "parent", "depth", (F.col("nd") + F.coalesce("_sub", F.lit(0))).alias("nd")),
    ):
        sizes = level if sizes is None else sizes.unionByName(level)
    sizes = materialized(sizes)

    # Preorder numbers, top-down: a child starts after its parent and its earlier siblings' subtrees.
    numbered = materialized(sizes.where(F.col("depth") == 0).select("node", "nd", F.lit(0).cast("long").alias("pre")))
    frontier = numbered
    for d in range(1, max_depth + 1):
        kids = sizes.where(F.col("depth") == d).select("node", "parent", "nd")
        kids = running_sum(kids, "parent", ["node"], "nd", F.substring("node", 1, 3), "_through")
        kids = kids.join(frontier.select(F.col("node").alias("parent"), F.col("pre").alias("_ppre")), "parent")
        level = materialized(
            kids.select("node", "nd", (F.col("_ppre") + 1 + F.col("_through") - F.col("nd")).alias("pre"))
        )
        numbered = numbered.unionByName(level)
        frontier = level
    info = materialized(sizes.select("node", "parent", "depth").join(numbered, "node"))

    # Reach of each subtree through edges outside the tree.
    pre_of = info.select(F.col("node").alias("nbr"), F.col("pre").alias("_wpre"), F.col("parent").alias("_wparent"))
    non_tree = adj.join(info.select("node", "parent", "pre", "nd"), "node").join(pre_of, "nbr").where(
        ~((F.col("parent") == F.col("nbr")) | (F.col("_wparent") == F.col("node")))
    )
    reach = non_tree.groupBy("node").agg(F.min("_wpre").alias("_lo"), F.max("_wpre").alias("_hi"))
    own = info.join(reach, "node", "left").select(
        "node", "parent", "depth", "pre", "nd",
        F.least("pre", F.coalesce("_lo", "pre")).alias("low"),
        F.greatest("pre", F.coalesce("_hi", "pre")).alias("high"),
    )
    reached = None
    for level in _by_levels(
        own,
        max_depth,
        lambda rows: rows,
        lambda rows, below: rows.join(
            below.groupBy(F.col("parent").alias("node")).agg(F.min("low").alias("_cl"), F.max("high").alias("_ch")),
            "node",
            "left",
        ).select(
            "node", "parent", "depth", "pre", "nd",
            F.least("low", F.coalesce("_cl", "low")).alias("low"),
            F.greatest("high", F.coalesce("_ch", "high")).alias("high"),
        ),
    ):
        reached = level if reached is None else reached.unionByName(level)
    reached = materialized(reached)

    # Blocks: tree edges are named by their child node.
    unrelated = non_tree.where(
        (F.col("pre") + F.col("nd") <= F.col("_wpre"))
    ).select(F.col("node").alias("src"), F.col("nbr").alias("dst"))
    parent_info = reached.select(
        F.col("node").alias("parent"), F.col("pre").alias("_ppre"), F.col("nd").alias("_pnd"),
        F.col("parent").alias("_grand"),
    )
    climbing = reached.join(parent_info, "parent").where(
        F.col("_grand").isNotNull()
        & ((F.col("low") < F.col("_ppre")) | (F.col("high") >= F.col("_ppre") + F.col("_pnd")))
    ).select(F.col("node").alias("src"), F.col("parent").alias("dst"))
    links = unrelated.unionByName(climbing)
    tree_edges = reached.where(F.col("parent").isNotNull()).select("node", "parent")
    labelled = connected_components(links) if links.limit(1).count() > 0 else None
    if labelled is None:
        blocks = tree_edges.select("node", F.col("node").alias("block"))
    else:
        blocks = tree_edges.join(labelled, "node", "left").select(
            "node", F.coalesce("component", "node").alias("block")
        )
    blocks = materialized(blocks)
    as_child = blocks.select("node", "block")
    as_parent = blocks.join(tree_edges, "node").select(F.col("parent").alias("node"), "block")
    parts = as_child.unionByName(as_parent).groupBy("node").agg(F.count_distinct("block").alias("n_parts"))
    return parts.where(F.col("n_parts") >= 2).join(
        clusters.withColumnRenamed("trace_id", "node"), "node"
    ).select(F.col("node").alias("trace_id"), "cluster_id", "n_parts")
