"""Continuous loading of raw entries into the log table with Structured Streaming.

Raw entries arrive as Parquet files in a landing folder. Each micro-batch:

* keeps, per entry id, the raw row with the least arrival time (ties: the
  least payload text, nulls first, then the least of the other columns) and
  admits it only if no earlier batch stored that id;
* appends the admitted rows, built as log table rows, to the table;
* sends every other row to a quarantine: those with a null id, and those whose
  id was already stored or that lost the choice above, exact copies included;
* writes per-batch deltas of two running results: per-trace-id counts and
  sightings, and per (UTC hour, stage) counts;
* if there is a watch list, appends a hit for every watched identifier that an
  admitted row names.

Every output of batch ``n`` is written to a ``batch=<n>`` folder with
overwrite, and the stream's checkpoint records which batches committed. A
batch replayed after a crash rewrites exactly its own folders, so the stored
results never lose or double rows across stops and restarts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.joins import bounded_broadcast
from logweave.functions.parallel import spread
from logweave.functions.payload import keep_rows, trace_hash
from logweave.functions.tokens import distinct_tokens, parse_instant
from logweave.operators.ingest import build_log_table
from logweave.operators.tracing import incidence
from logweave.session import materialized
from logweave.sources.tables import LOG_COLUMNS

BATCH = "batch"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of a continuous load, all under one root on shared storage."""

    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "log_table")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def trace_deltas(self) -> str:
        return os.path.join(self.root, "trace_count_deltas")

    @property
    def hourly_deltas(self) -> str:
        return os.path.join(self.root, "hourly_count_deltas")

    @property
    def hits(self) -> str:
        return os.path.join(self.root, "watch_hits")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _stored_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col(BATCH) < batch_id)


def _write_slice(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def watch_hits(rows: DataFrame, watch: DataFrame) -> DataFrame:
    """One row per log table row and identifier of ``watch`` (identifier, kind) whose trace id it holds."""
    named = rows.select(F.col("id").alias("log_id"), "span_id", "created_at", "employee_code", F.explode(distinct_tokens(F.col("trace_ids"))).alias("trace_id"))
    watched = watch.select("identifier", "kind", trace_hash(F.col("identifier")).alias("trace_id"))
    return named.join(bounded_broadcast(watched), "trace_id").select("identifier", "kind", "log_id", "span_id", "created_at", "employee_code")


def process_batch(batch: DataFrame, batch_id: int, paths: StreamPaths, watch: DataFrame | None = None) -> None:
    """Admit, store and count one micro-batch (see the module description).

    Most ids come once, in one batch: their rows are admitted where they lie. Only
    rows of the other ids are compared with each other. What is counted is read
    from the stored rows, so each payload is parsed once.
    """
    spark = batch.sparkSession
    columns = batch.columns
    batch = spread(batch)
    keyed = batch.where(F.col("id").isNotNull())
    ids = keyed.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).persist()
    earlier = _stored_before(spark, paths.table, batch_id)
    if earlier is None:
        contested = ids.where("_n > 1").select("id", F.lit(False).alias("_known"))
    else:
        # Ids grow with time, so the batch's range lets Parquet statistics skip most stored files.
        low, high = ids.agg(F.min("id"), F.max("id")).first()
        known = earlier.where(F.col("id").between(low, high)).select("id", F.lit(True).alias("_known"))
        contested = ids.join(known, "id", "left").select("id", "_n", F.coalesce("_known", F.lit(False)).alias("_known")).where("_n > 1 or _known").drop("_n")
    contested = bounded_broadcast(materialized(contested))
    ids.unpersist()

    # Copies are counted together: an entry sent a million times is one row here.
    versions = materialized(keyed.join(contested, "id").groupBy(*columns, "_known").agg(F.count(F.lit(1)).alias("_copies")))
    preference = F.struct("received_at", "details", *[c for c in columns if c not in ("id", "received_at", "details")])
    chosen = materialized(versions.where("not _known").groupBy("id").agg(F.min(preference).alias("_r")).select("id", "_r.*").select(*columns))
    # Kept after the union, as payloads would otherwise be parsed by a plan for each of its sides.
    admitted = keep_rows(keyed.join(contested, "id", "left_anti").select(*columns).unionByName(chosen), F.col("id").isNotNull())
    built = build_log_table(admitted).select(*LOG_COLUMNS)
    _write_slice(built, paths.table, batch_id)
    rows = spark.read.schema(built.schema).parquet(os.path.join(paths.table, f"{BATCH}={batch_id}"))

    stored = chosen.select(F.col("id").alias("_stored_id"), F.struct(*columns).alias("_stored"))
    marked = versions.join(stored, F.col("id") == F.col("_stored_id"), "left")
    is_stored = F.struct(*columns).eqNullSafe(F.col("_stored")).cast("int")
    left_over = F.array_repeat(F.lit(0), (F.col("_copies") - is_stored).cast("int"))
    rejected = marked.select(*columns, F.explode(left_over).alias("_copy")).drop("_copy")
    quarantine = batch.where(F.col("id").isNull()).withColumn("reason", F.lit("null_id")).unionByName(
        rejected.withColumn("reason", F.lit("reused_id"))
    )
    _write_slice(quarantine, paths.quarantine, batch_id)

    trace_delta = incidence(rows, carry=("created_at",)).groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("entry_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    _write_slice(trace_delta, paths.trace_deltas, batch_id)

    timed = rows.withColumn("_at", parse_instant(F.col("created_at"))).where(F.col("_at").isNotNull())
    hourly_delta = timed.groupBy(F.date_trunc("hour", "_at").alias("hour"), "span_id").agg(
        F.count(F.lit(1)).alias("n_entries")
    )
    _write_slice(hourly_delta, paths.hourly_deltas, batch_id)
    if watch is not None:
        _write_slice(watch_hits(rows, watch), paths.hits, batch_id)


def start_log_append(
    spark: SparkSession,
    landing: str,
    schema: str,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    watch: DataFrame | None = None,
) -> StreamingQuery:
    """Start the continuous load of the Parquet files in ``landing`` (globs allowed); runs until all are processed.

    All new files make one batch, or ``files_per_batch`` at a time, oldest
    modification time first. Within a batch the earliest arrival of an id wins;
    across batches the earlier batch does. Stopping and starting again with
    the same ``paths`` resumes after the last committed batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing)
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, paths, watch))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stored_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The log table built so far."""
    return spark.read.parquet(paths.table).select(*LOG_COLUMNS)


def stored_hits(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All hits on the watch list so far."""
    return spark.read.parquet(paths.hits).drop(BATCH)


def trace_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per trace id: entry_count, first_seen and last_seen over everything stored so far."""
    deltas = spark.read.parquet(paths.trace_deltas)
    return deltas.groupBy("trace_id").agg(
        F.sum("entry_count").cast("long").alias("entry_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def hourly_span_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per (UTC hour, stage): entries stored so far, late arrivals included."""
    deltas = spark.read.parquet(paths.hourly_deltas)
    return deltas.groupBy("hour", "span_id").agg(F.sum("n_entries").cast("long").alias("n_entries"))
