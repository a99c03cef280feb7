"""Ready-to-run jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the tables
(``log_entries``, ``stored_log``, ``log_files``, ``span_phases``,
``watch_identifiers``, each as ``<name>.parquet``) and returns a DataFrame.
Jobs that store tables replace them under ``tables/`` in the session's shared
folder (``spark.checkpoint.dir``); each names its tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from logweave.functions.parallel import spread
from logweave.operators import behavior, cliques, clusters, connections, embeddings, graph, ingest, metromap, monitoring, process, sharing, sketches, tracing
from logweave.plans import loads
from logweave.session import materialized, prepare, table_dir
from logweave.sources import log_documents
from logweave.sources.tables import read_table

logger = logging.getLogger(__name__)

# The stage and time range of the lookup job: one week of file listings.
LOOKUP_SPAN = "api.files.list"
LOOKUP_START = "2025-11-01"
LOOKUP_END = "2025-11-08"

# The id list of the list lookup job.
LOOKUP_TRACE_IDS = "b722e54e59f065"


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "stored_log")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(prepare(spark), folder, "log_entries")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The raw entries, read by all cores, for jobs that parse their payloads."""
    return spread(_raw(spark, folder))


def _phases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "span_phases")


def _built(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.build_log_table(_payloads(spark, folder))


# Stored-log tracing.
def traced_entries(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.traced_entries(_stored(spark, folder))


def trace_incidence(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.trace_incidence(_stored(spark, folder))


def log_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.log_lookup(_stored(spark, folder), LOOKUP_SPAN, LOOKUP_START, LOOKUP_END)


def trace_list_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.log_lookup(_stored(spark, folder), trace_ids=LOOKUP_TRACE_IDS)


def distinct_trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.distinct_trace_ids(_stored(spark, folder))


def entity_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.entity_cardinality(_stored(spark, folder))


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.trace_summary(_stored(spark, folder))


def lifecycle_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.lifecycle_timeline(_stored(spark, folder))


def entry_links(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.entry_links(_stored(spark, folder))


def entry_links_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.entry_links(_stored(spark, folder), link_employee=True)


def employee_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.employee_pairs(_stored(spark, folder))


def lifecycle_phases(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.lifecycle_phases(_stored(spark, folder), _phases(spark, folder))


def lifecycle_variants(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.lifecycle_variants(_stored(spark, folder), _phases(spark, folder))


def hot_trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.hot_trace_ids(_stored(spark, folder))


def employee_activity(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.employee_activity(_stored(spark, folder))


def span_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.span_summary(_stored(spark, folder))


def trace_span_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.trace_span_matrix(_stored(spark, folder))


def top_lines_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return tracing.top_lines_by_frequency(_stored(spark, folder))


# Process mining.
def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return process.stage_transitions(_stored(spark, folder))


def stage_transition_model(spark: SparkSession, folder: str) -> DataFrame:
    return process.stage_transition_model(process.stage_transitions(_stored(spark, folder)))


def lifecycle_surprise(spark: SparkSession, folder: str) -> DataFrame:
    return process.lifecycle_surprise(_stored(spark, folder))


def lifecycle_start_stages(spark: SparkSession, folder: str) -> DataFrame:
    return process.lifecycle_start_stages(_stored(spark, folder))


def trace_handoffs(spark: SparkSession, folder: str) -> DataFrame:
    return process.trace_handoffs(_stored(spark, folder))


def polling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return process.polling_sessions(_stored(spark, folder))


def trace_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return process.trace_gaps(_stored(spark, folder))


def stage_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return process.stage_dwell_times(_stored(spark, folder))


def upload_to_finalize_latency(spark: SparkSession, folder: str) -> DataFrame:
    return process.upload_to_finalize_latency(_stored(spark, folder), _phases(spark, folder))


def lifecycle_milestones(spark: SparkSession, folder: str) -> DataFrame:
    return process.lifecycle_milestones(_stored(spark, folder), _phases(spark, folder))


def error_precursors(spark: SparkSession, folder: str) -> DataFrame:
    return process.error_precursors(_stored(spark, folder))


def daily_trace_activity(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.daily_trace_activity(_stored(spark, folder))


# Sketches.
def approx_distinct_trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_trace_ids(_stored(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitters(_stored(spark, folder))


def approx_entry_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_entry_count_quantiles(_stored(spark, folder))


# Building the log table from raw entries.
def log_table(spark: SparkSession, folder: str) -> DataFrame:
    return _built(spark, folder)


def log_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.log_key_violations(_raw(spark, folder))


def ingest_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_report(_payloads(spark, folder))


def entry_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.entry_identifiers(_payloads(spark, folder))


def trace_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.trace_id_dictionary(_payloads(spark, folder))


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.hash_collisions(ingest.trace_id_dictionary(_payloads(spark, folder)))


def payload_validation(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.payload_validation(_payloads(spark, folder))


def extraction_rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.extraction_rule_coverage(_payloads(spark, folder))


def untraced_spans(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.untraced_spans(_built(spark, folder))


def session_files(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.session_files(_payloads(spark, folder))


def duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.duplicate_entries(_raw(spark, folder))


def session_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.session_timeline(_payloads(spark, folder))


def entity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.entity_timeline(_built(spark, folder), read_table(spark, folder, "watch_identifiers"))


def watched_connections(spark: SparkSession, folder: str) -> DataFrame:
    return connections.watched_connections(_built(spark, folder), read_table(spark, folder, "watch_identifiers"))


def hourly_span_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _payloads(spark, folder)
    once = raw.select(*[c for c in raw.columns if c != "received_at"]).distinct()
    return monitoring.hourly_span_counts(ingest.build_log_table(once))


def late_entries(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.late_entries(_raw(spark, folder))


def timestamp_validation(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.timestamp_validation(_raw(spark, folder))


# Jobs that store tables.
def log_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the table ``strict_log``; ``strict_log_violations`` lists why a load was refused, and is empty after one that wasn't."""
    outcome = loads.write_log_table(_payloads(spark, folder), table_dir(spark, "strict_log"))
    reasons = table_dir(spark, "strict_log_violations")
    outcome.violations.write.mode("overwrite").parquet(reasons)
    if not outcome.written:
        logger.error("Load refused, stored table left as it was: null or repeated entry ids, listed in %s", reasons)
    return outcome.rows


def log_load_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``log`` and ``log_quarantine``."""
    return loads.load_with_quarantine(
        _payloads(spark, folder), table_dir(spark, "log"), table_dir(spark, "log_quarantine")
    )


def raw_lifecycle_timeline(spark: SparkSession, folder: str) -> DataFrame:
    stored = log_load_quarantine(spark, folder)
    return tracing.lifecycle_timeline(stored)


def raw_metromap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``log`` and ``log_quarantine``, and report on the stations of the loaded log."""
    return clusters.station_report(log_load_quarantine(spark, folder))


def anonymized_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``log``, ``log_quarantine`` and, for others to read, ``shareable_log``."""
    return loads.store_log(sharing.anonymized_log(log_load_quarantine(spark, folder)), table_dir(spark, "shareable_log"))


def archive_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``repaired_log`` and ``unresolved_trace_ids``."""
    return loads.migrate_archive(_stored(spark, folder), table_dir(spark, "repaired_log"), table_dir(spark, "unresolved_trace_ids"))


def log_file_entries(spark: SparkSession, folder: str) -> DataFrame:
    return log_documents.log_file_entries(read_table(prepare(spark), folder, "log_files"))


def log_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables ``file_log``, ``file_log_quarantine`` and ``file_log_report`` (one row per document)."""
    table = table_dir(spark, "file_log")
    documents = read_table(prepare(spark), folder, "log_files")
    loads.load_documents(documents, table, table_dir(spark, "file_log_quarantine"), table_dir(spark, "file_log_report"))
    return spark.read.parquet(table)


def load_log_folder(spark: SparkSession, source: str) -> DataFrame:
    """Load all JSON files under the folder ``source`` and return a report per file.

    Replaces the tables ``folder_log``, ``folder_log_quarantine`` and ``folder_log_report``.
    """
    documents = log_documents.read_documents(prepare(spark), source)
    return loads.load_documents(documents, *[table_dir(spark, f"folder_log{part}") for part in ("", "_quarantine", "_report")])


# The metromap.
def metro_lines(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.metro_lines(_stored(spark, folder))


def metro_lines_all(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.metro_lines_all(_stored(spark, folder))


def metro_stations(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.metro_stations(metromap.metro_lines_all(_stored(spark, folder)))


def metro_segments(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.metro_segments(metromap.metro_lines_all(_stored(spark, folder)))


def metro_stops(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.metro_stops(metromap.metro_lines_all(_stored(spark, folder)))


def mermaid_export(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.mermaid_export(_stored(spark, folder))


def dot_export(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.dot_export(metromap.metro_lines_all(_stored(spark, folder)))


def line_density(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.line_density(metromap.metro_lines_all(_stored(spark, folder)))


def cooccurrence_edges(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.cooccurrence_edges(_stored(spark, folder))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.similar_lines(materialized(metromap.metro_lines_all(_stored(spark, folder))))


def approx_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.approx_similar_lines(materialized(metromap.metro_lines_all(_stored(spark, folder))))


# The station graph.
def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return metromap.cooccurrence_edges(_stored(spark, folder))


def _cliques(spark: SparkSession, folder: str) -> cliques.Cliques:
    return cliques.station_cliques(_stored(spark, folder))


def station_degree(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_degree(_edges(spark, folder))


def station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_clusters(metromap.cluster_edges(_stored(spark, folder)))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.cluster_summary(_stored(spark, folder))


def station_roles(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.station_roles(_stored(spark, folder))


def cluster_lines(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.cluster_lines(_stored(spark, folder))


def station_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_triangles(_cliques(spark, folder))


def station_centrality(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_centrality(_cliques(spark, folder))


def station_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_communities(_cliques(spark, folder))


def station_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_anomalies(_cliques(spark, folder))


def station_hops(spark: SparkSession, folder: str) -> DataFrame:
    stations = _cliques(spark, folder)
    return graph.station_hops(stations, materialized(station_clusters(spark, folder)))


def station_kcore(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_kcore(_cliques(spark, folder))


def top_partners(spark: SparkSession, folder: str) -> DataFrame:
    return graph.top_partners(_edges(spark, folder))


def entry_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.entry_clusters(tracing.incidence(_stored(spark, folder), carry=()))


def station_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return embeddings.station_embeddings(_stored(spark, folder))


def employee_behavior_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.employee_behavior_anomalies(_stored(spark, folder))


def station_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    return graph.station_betweenness(_edges(spark, folder))


def bridge_stations(spark: SparkSession, folder: str) -> DataFrame:
    stored = _stored(spark, folder)
    edges = materialized(metromap.block_edges(stored))
    clusters = materialized(graph.station_clusters(metromap.cluster_edges(stored)))
    return graph.bridge_stations(edges, clusters, graph.station_hops(edges, clusters))
