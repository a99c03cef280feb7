"""The metromap: distinct trace id lists drawn as metro lines over stations.

A *line* is a distinct stored ``trace_ids`` value holding a space; its stops
are its tokens in order. Lines are numbered by byte order of their text and
stations by first appearance along the numbered lines. The exports produce
one row per statement of a Mermaid or Graphviz file, with a sort key, so a
file of any size is written by Spark rather than assembled on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.pairs import pairs_in_lists
from logweave.functions.tokens import tokens
from logweave.operators.graph import connected_components

# Fill colours of the Mermaid export, one per cluster in turn.
MERMAID_COLOURS = ("#e74c3c", "#3498db", "#2ecc71", "#f39c12", "#9b59b6", "#1abc9c", "#e67e22", "#34495e")


def _candidates(log: DataFrame) -> DataFrame:
    return log.where(F.col("trace_ids").contains(" ")).select("trace_ids").distinct()


def metro_lines(log: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` distinct multi-id lists in byte order (a top-k, not a sort)."""
    return _candidates(log).orderBy("trace_ids").limit(limit)


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order`` over the whole frame.

    The frame is range-partitioned on the order and checkpointed, so the
    partition holding each row is fixed; rows are ranked inside their
    partition and shifted by the row counts of the partitions before it, a
    table with one row per partition. No task sees more than its partition.
    """
    spark = df.sparkSession
    from logweave.session import shared_dir

    shared_dir(spark)
    parted = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    ranked = parted.withColumn("_rn", F.row_number().over(within))
    # One offset row per partition: a bounded side.
    ranked = ranked.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("long")).drop("_part", "_rn", "_offset")


def metro_lines_all(log: DataFrame) -> DataFrame:
    """Every line, numbered by byte order of its text."""
    return number_rows(_candidates(log), [F.col("trace_ids").asc()], "line_no").select("line_no", "trace_ids")


def numbered_sample(log: DataFrame, limit: int = 10) -> DataFrame:
    """The metromap sample with line numbers 1..limit (at most ``limit`` rows)."""
    sample = metro_lines(log, limit)
    return sample.select(F.row_number().over(Window.orderBy("trace_ids")).cast("long").alias("line_no"), "trace_ids")


def metro_stops(lines: DataFrame, with_station: bool = True) -> DataFrame:
    """One row per stop of each line with two or more stops: line_no, pos, trace_id[, station_no]."""
    stops = lines.select("line_no", tokens(F.col("trace_ids")).alias("_stops")).where(F.size("_stops") >= 2)
    stops = stops.select("line_no", F.posexplode("_stops").alias("pos", "trace_id")).select(
        "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "trace_id"
    )
    if not with_station:
        return stops
    return stops.join(metro_stations(lines).select("trace_id", "station_no"), "trace_id").select(
        "line_no", "pos", "trace_id", "station_no"
    )


def metro_stations(lines: DataFrame) -> DataFrame:
    """One station per distinct stop, numbered by first appearance, with a short label."""
    stops = metro_stops(lines, with_station=False)
    first = stops.groupBy("trace_id").agg(F.min(F.struct("line_no", "pos")).alias("_first"))
    first = first.select("trace_id", F.col("_first.line_no").alias("_l"), F.col("_first.pos").alias("_p"))
    numbered = number_rows(first, [F.col("_l").asc(), F.col("_p").asc()], "station_no")
    return numbered.select(
        "station_no",
        "trace_id",
        F.concat(F.expr("left(trace_id, 6)"), F.lit("<br/>..."), F.expr("right(trace_id, 6)")).alias("label"),
    )


def metro_segments(lines: DataFrame) -> DataFrame:
    """Directed edges between consecutive stops of each line; parallel edges kept."""
    stops = lines.select("line_no", tokens(F.col("trace_ids")).alias("_s")).where(F.size("_s") >= 2)
    hops = F.transform(
        F.sequence(F.lit(1), F.size("_s") - 1),
        lambda i: F.struct(
            i.cast("int").alias("hop"), F.element_at("_s", i).alias("src"), F.element_at("_s", i + 1).alias("dst")
        ),
    )
    return stops.select("line_no", F.inline(hops))


def line_density(lines: DataFrame) -> DataFrame:
    """Lines running directly between two stations, in either direction."""
    seg = metro_segments(lines).where(F.col("src") != F.col("dst"))
    return seg.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.count_distinct("line_no").alias("n_lines")
    )


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), c, F.lit('"'))


def dot_export(lines: DataFrame) -> DataFrame:
    """Graphviz text: ``graph G {``, one chain per line from a ``line<n>`` node, ``}``."""
    stops = lines.select("line_no", tokens(F.col("trace_ids")).alias("_s")).where(F.size("_s") >= 2)
    chain = F.concat(
        F.lit("    "),
        _quoted(F.concat(F.lit("line"), F.col("line_no").cast("string"))),
        F.array_join(F.transform("_s", lambda s: F.concat(F.lit(" -- "), _quoted(s))), ""),
    )
    spark = lines.sparkSession
    body = stops.select(F.lit("lines").alias("section"), F.col("line_no").cast("long").alias("seq"), chain.alias("text"))
    ends = spark.createDataFrame([("header", 1, "graph G {"), ("footer", 1, "}")], "section string, seq long, text string")
    return ends.unionByName(body)


def mermaid_export(log: DataFrame, limit: int = 10) -> DataFrame:
    """Mermaid text of the sample: stations, one labelled chain per line, one colour per cluster."""
    lines = numbered_sample(log, limit)
    stations = metro_stations(lines)
    stops = metro_stops(lines, with_station=False).join(stations.select("trace_id", "station_no"), "trace_id")

    station_rows = stations.select(
        F.lit("stations").alias("section"),
        F.col("station_no").alias("seq"),
        F.format_string('S%d["%s"]', F.col("station_no"), F.col("label")).alias("text"),
    )
    per_line = stops.groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("pos", "station_no"))).alias("_s"))
    delimiter = F.concat(F.lit(" -->|line"), F.col("line_no").cast("string"), F.lit("| "))
    names = F.transform("_s", lambda s: F.concat(F.lit("S"), s["station_no"].cast("string")))
    chain = F.aggregate(
        F.slice(names, 2, F.size(names)), names[0], lambda acc, x: F.concat(acc, delimiter, x)
    )
    line_rows = per_line.select(F.lit("lines").alias("section"), F.col("line_no").alias("seq"), chain.alias("text"))

    # Stations sharing a line are one cluster; clusters are ranked by their smallest station number.
    links = stops.select(
        F.concat(F.lit("s"), F.col("station_no").cast("string")).alias("src"),
        F.concat(F.lit("l"), F.col("line_no").cast("string")).alias("dst"),
    )
    member = connected_components(links).where(F.col("node").startswith("s")).select(
        F.substring("node", 2, 40).cast("long").alias("station_no"), "component"
    )
    cluster_min = member.groupBy("component").agg(F.min("station_no").alias("_min"))
    ranked = cluster_min.select(
        "component", F.dense_rank().over(Window.orderBy("_min")).alias("_rank")
    )
    colours = F.array(*[F.lit(c) for c in MERMAID_COLOURS])
    style_rows = member.join(ranked, "component").select(
        F.lit("styles").alias("section"),
        F.col("station_no").alias("seq"),
        F.format_string(
            "style S%d fill:%s,color:#fff",
            F.col("station_no"),
            F.element_at(colours, (F.pmod(F.col("_rank") - 1, F.lit(len(MERMAID_COLOURS))) + 1).cast("int")),
        ).alias("text"),
    )
    spark = log.sparkSession
    header = spark.createDataFrame([("header", 1, "graph LR")], "section string, seq long, text string")
    return header.unionByName(station_rows).unionByName(line_rows).unionByName(style_rows)


def cooccurrence_edges(log: DataFrame, block: int = 256) -> DataFrame:
    """Pairs of tokens seen in one list: distinct lists and entries holding both.

    Lists are counted first, so each distinct list is expanded into its pairs
    once, in blocks of ``block`` tokens (see :func:`logweave.functions.pairs.pairs_in_lists`).
    """
    lists = log.groupBy("trace_ids").agg(F.count(F.lit(1)).alias("_entries"))
    lists = lists.select("_entries", F.sort_array(F.array_distinct(tokens(F.col("trace_ids")))).alias("_t")).where(F.size("_t") >= 2)
    return pairs_in_lists(lists, "_t", ("_entries",), block).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_entries").alias("n_entries")
    )


def cluster_edges(log: DataFrame) -> DataFrame:
    """A sparse graph with the same components as the co-occurrence graph.

    Each list is a clique of the co-occurrence graph; a star from the list's
    smallest token to each other token connects the same nodes with one
    edge per token instead of one per pair.
    """
    lists = log.select(F.array_distinct(tokens(F.col("trace_ids"))).alias("_t")).where(F.size("_t") >= 2).distinct()
    hubs = lists.select(F.array_min("_t").alias("src"), F.explode("_t").alias("dst"))
    return hubs.where(F.col("src") != F.col("dst")).distinct()


def block_edges(log: DataFrame) -> DataFrame:
    """A sparse graph that falls apart into the same parts as the co-occurrence graph when any one station is removed.

    Each list keeps the star of :func:`cluster_edges` and a path through the other
    tokens: without its centre the path still connects the list, without another token the star does.
    """
    lists = log.select(F.sort_array(F.array_distinct(tokens(F.col("trace_ids")))).alias("_t")).where(F.size("_t") >= 2).distinct()
    spokes = F.transform(F.slice("_t", F.lit(2), F.size("_t")), lambda t: F.struct(F.col("_t")[0].alias("src"), t.alias("dst")))
    path = F.transform(F.slice("_t", F.lit(3), F.size("_t")), lambda t, i: F.struct(F.get("_t", i + 1).alias("src"), t.alias("dst")))
    return lists.select(F.inline(F.concat(spokes, path))).distinct()


def _line_sets(lines: DataFrame) -> DataFrame:
    sets = lines.select("line_no", F.array_distinct(tokens(F.col("trace_ids"))).alias("stops"))
    return sets.where(F.size("stops") >= 2)


def _jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_lines(lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of lines whose stop sets have Jaccard similarity at least ``threshold``.

    Exact, by prefix filtering: order every set by a global token order (rare
    tokens first); two sets reaching the threshold must share a token within
    their first ``k - ceil(threshold * k) + 1`` tokens. Only those prefixes
    are joined, and every candidate is verified on the full sets.
    """
    from logweave.functions.pairs import pairs_within_groups

    sets = _line_sets(lines)
    token_rows = sets.select("line_no", F.explode("stops").alias("token"))
    freq = token_rows.groupBy("token").agg(F.count(F.lit(1)).alias("_f"))
    ranked = token_rows.join(freq, "token")
    ordered = ranked.groupBy("line_no").agg(F.array_sort(F.collect_list(F.struct("_f", "token"))).alias("_o"))
    k = F.size("_o")
    need = F.ceil(k * F.lit(threshold) - F.lit(1e-9))
    prefix = ordered.select("line_no", F.explode(F.slice("_o", 1, k - need + 1)).alias("_e")).select(
        "line_no", F.col("_e.token").alias("token")
    )
    candidates = pairs_within_groups(prefix, "token", "line_no", "line_a", "line_b").select("line_a", "line_b").distinct()
    a = sets.select(F.col("line_no").alias("line_a"), F.col("stops").alias("_a"))
    b = sets.select(F.col("line_no").alias("line_b"), F.col("stops").alias("_b"))
    scored = candidates.join(a, "line_a").join(b, "line_b").select("line_a", "line_b", _jaccard(F.col("_a"), F.col("_b")).alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold - 1e-12)


def approx_similar_lines(
    lines: DataFrame, threshold: float = 0.8, bands: int = 20, rows_per_band: int = 5
) -> DataFrame:
    """Near-duplicate lines by MinHash banding; every reported pair is verified exactly.

    Each set gets ``bands * rows_per_band`` MinHash values; lines agreeing on
    all values of any band become candidates. A pair at similarity 0.8 is
    missed with probability ``(1 - 0.8**rows_per_band) ** bands`` (about 4e-4
    with the defaults). Candidates are scored on their full sets, so no pair
    below ``threshold`` is reported.
    """
    from logweave.functions.pairs import pairs_within_groups

    sets = _line_sets(lines)
    n = bands * rows_per_band
    def seeded(seed: int):
        return lambda t: F.xxhash64(F.lit(seed), t)

    sig = F.array(*[F.array_min(F.transform("stops", seeded(s))) for s in range(n)])
    signed = sets.select("line_no", sig.alias("_sig"))
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(F.slice("_sig", b * rows_per_band + 1, rows_per_band)).alias("key"),
            )
            for b in range(bands)
        ]
    )
    buckets = signed.select("line_no", F.inline(band_keys)).select(
        F.concat_ws(":", F.col("band").cast("string"), F.col("key").cast("string")).alias("bucket"), "line_no"
    ).distinct()
    candidates = pairs_within_groups(buckets, "bucket", "line_no", "line_a", "line_b").select("line_a", "line_b").distinct()
    a = sets.select(F.col("line_no").alias("line_a"), F.col("stops").alias("_a"))
    b = sets.select(F.col("line_no").alias("line_b"), F.col("stops").alias("_b"))
    scored = candidates.join(a, "line_a").join(b, "line_b").select("line_a", "line_b", _jaccard(F.col("_a"), F.col("_b")).alias("jaccard"))
    return scored.where(F.col("jaccard") >= threshold - 1e-12)
