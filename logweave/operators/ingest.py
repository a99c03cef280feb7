"""Building the log table from raw entries, and audits of that build.

Raw entries carry a JSON payload; the log table keeps seven entry fields and
replaces ``trace_ids`` with hashes of the identifiers the payload names. All
steps are narrow projections over the raw rows except the audits that group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.payload import (
    RULES,
    TRACE_ID_DIGITS,
    distinct_item_keys,
    identifiers_from_keys,
    key_is_truthy,
    keep_rows,
    key_text,
    payload_items,
    trace_hash,
    trace_ids_text,
    with_strict_json,
)
from logweave.functions.joins import bounded_broadcast
from logweave.functions.tokens import tokens
from logweave.operators.tracing import incidence
from logweave.session import materialized
from logweave.sources.tables import LOG_COLUMNS

ITEMS = "_items"
KEYS = "_keys"
IDENTIFIERS = "_identifiers"


def with_payload_items(raw: DataFrame) -> DataFrame:
    """Add ``_items``: per rule, the item keys it contributes (payload parsed once)."""
    return payload_items(raw, "details", ITEMS)


def _items(rules: tuple[str, ...] = RULES) -> dict[str, F.Column]:
    return {r: F.col(f"{ITEMS}.{r}") for r in rules}


def with_identifiers(raw: DataFrame) -> DataFrame:
    """Add ``_keys`` (distinct item keys in rule order) and ``_identifiers`` (truthy texts)."""
    df = with_payload_items(raw).withColumn(KEYS, distinct_item_keys(_items()))
    return df.withColumn(IDENTIFIERS, identifiers_from_keys(F.col(KEYS)))


def build_log_table(raw: DataFrame, digits: int = TRACE_ID_DIGITS) -> DataFrame:
    """The log table: seven entry fields plus recomputed ``trace_ids``; one row per raw row."""
    df = with_identifiers(raw)
    return df.select(
        *[
            (trace_ids_text(F.col(IDENTIFIERS), digits) if c == "trace_ids" else F.col(c)).alias(c)
            for c in LOG_COLUMNS
        ]
    )


def ingest_report(raw: DataFrame, width: int = 48) -> DataFrame:
    """Audit row per raw entry: stage, identifiers shortened for display, trace ids.

    The identifier list is the one before falsy values are dropped, with JSON
    null shown as ''; 'N/A' stands for a missing stage, list or hash string.
    """
    df = with_identifiers(raw)
    shown = F.transform(F.col(KEYS), lambda k: F.when(k == "z", F.lit("")).otherwise(key_text(k)))
    trace_ids = trace_ids_text(F.col(IDENTIFIERS))
    return df.select(
        "id",
        F.coalesce(F.nullif(F.col("span_id"), F.lit("")), F.lit("N/A")).alias("span_id"),
        F.when(F.size(KEYS) > 0, F.substring(F.array_join(shown, ", "), 1, width))
        .otherwise(F.lit("N/A"))
        .alias("identifiers"),
        F.when(trace_ids == "", F.lit("N/A")).otherwise(trace_ids).alias("trace_ids"),
    )


def entry_identifiers(raw: DataFrame) -> DataFrame:
    """One row per identifier of each raw entry, with its 1-based place and hash."""
    df = with_identifiers(raw)
    # Exploding a bare column lets the optimizer add a "non-empty" filter on it,
    # which is then pushed below the parse with the parse copied in; an
    # expression (identifiers are never null, so array_compact keeps them all)
    # leaves the parse to run once per row.
    listed = F.array_compact(F.col(IDENTIFIERS))
    return df.select("id", F.posexplode(listed).alias("pos", "identifier")).select(
        "id",
        (F.col("pos") + 1).cast("int").alias("pos"),
        "identifier",
        trace_hash(F.col("identifier")).alias("trace_id"),
    )


def trace_id_dictionary(raw: DataFrame) -> DataFrame:
    """Reverse index from each identifier to its trace id, with entry count and sightings."""
    df = with_identifiers(raw)
    named = df.select("created_at", F.explode(F.array_distinct(IDENTIFIERS)).alias("identifier"))
    return named.groupBy("identifier").agg(
        trace_hash(F.col("identifier")).alias("trace_id"),
        F.count(F.lit(1)).alias("n_entries"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def hash_collisions(dictionary: DataFrame) -> DataFrame:
    """Trace ids reached by two or more distinct identifiers, which merge unrelated entities."""
    dictionary = materialized(dictionary.select("trace_id", "identifier"))
    counted = dictionary.groupBy("trace_id").agg(F.count(F.lit(1)).alias("n_identifiers"))
    shared = counted.where(F.col("n_identifiers") >= 2)
    lists = (
        dictionary.join(shared.select("trace_id"), "trace_id", "left_semi")
        .groupBy("trace_id")
        .agg(F.sort_array(F.collect_list(F.col("identifier").cast("binary"))).alias("_ids"))
    )
    return shared.join(lists, "trace_id").select(
        "trace_id",
        "n_identifiers",
        F.transform("_ids", lambda b: b.cast("string")).alias("identifiers"),
    )


def payload_validation(raw: DataFrame) -> DataFrame:
    """Raw entries whose payload is missing, malformed JSON or not a JSON object."""
    parsed = with_strict_json(raw, "details", "_v")
    problem = (
        F.when(F.col("details").isNull(), F.lit("null_payload"))
        .when(F.col("_v").isNull(), F.lit("malformed"))
        .when(~F.col("details").rlike(r"^[ \t\n\r]*\{"), F.lit("not_object"))
    )
    checked = parsed.select("id", "received_at", "span_id", problem.alias("problem"))
    return keep_rows(checked, F.col("problem").isNotNull())


def extraction_rule_coverage(raw: DataFrame) -> DataFrame:
    """Per rule: entries where it yields a truthy identifier, and how many it yields."""
    df = with_payload_items(raw)
    counts = {r: F.size(F.filter(F.col(f"{ITEMS}.{r}"), key_is_truthy)) for r in RULES}
    per_row = df.select(*[counts[r].alias(r) for r in RULES])
    totals = per_row.agg(
        *[F.sum(F.col(r)).alias(f"{r}__ids") for r in RULES],
        *[F.count(F.when(F.col(r) > 0, True)).alias(f"{r}__entries") for r in RULES],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.col(f"{r}__entries").cast("long").alias("n_entries"),
                F.coalesce(F.col(f"{r}__ids"), F.lit(0)).cast("long").alias("n_identifiers"),
            )
            for r in RULES
        ]
    )
    return totals.select(F.inline(rows))


def untraced_spans(log: DataFrame) -> DataFrame:
    """Per stage: entries, entries without any identifier, and their share."""
    return log.groupBy("span_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.count(F.when(F.col("trace_ids") == "", True)).alias("n_untraced"),
    ).withColumn("share", F.col("n_untraced") / F.col("n_entries"))


def _with_session(df: DataFrame) -> DataFrame:
    """Add ``session_id`` and ``files`` from the payload's items; ``files`` is null where no session is named."""
    files = identifiers_from_keys(distinct_item_keys(_items(), RULES[:-1]))
    named = F.when(F.size(F.col(f"{ITEMS}.session_id")) > 0, F.array_distinct(files))
    return df.withColumn("session_id", key_text(F.get(f"{ITEMS}.session_id", F.lit(0)))).withColumn("files", named)


def session_files(raw: DataFrame) -> DataFrame:
    """Files named together with a session in one payload, per (session, file)."""
    return _named_files(_with_session(with_payload_items(raw)))


def _named_files(df: DataFrame) -> DataFrame:
    # Payloads without a session id name no files here; their rows explode to nothing.
    named = df.select("session_id", "created_at", F.explode(F.array_compact("files")).alias("identifier"))
    return named.groupBy("session_id", "identifier").agg(
        F.count(F.lit(1)).alias("n_entries"), F.min("created_at").alias("first_seen")
    )


def log_key_violations(raw: DataFrame) -> DataFrame:
    """Entry ids that break the primary key: repeated ids, and one row for null ids."""
    return (
        raw.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | F.col("id").isNull())
    )


def duplicate_entries(raw: DataFrame) -> DataFrame:
    """Repeated entry ids, told apart as harmless resends or conflicting reuse."""
    fields = [c for c in raw.columns if c != "received_at"]
    versions = raw.where(F.col("id").isNotNull()).groupBy(*fields).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    per_id = versions.groupBy("id").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        "id",
        "n_rows",
        "n_versions",
        F.when(F.col("n_versions") == 1, F.lit("resend")).otherwise(F.lit("conflict")).alias("kind"),
        "first_received",
        "last_received",
    )


def entity_timeline(log: DataFrame, watch: DataFrame) -> DataFrame:
    """Incidence rows of chosen files or sessions, found by hashing their names.

    The watch list is broadcast only after counting shows it is small. The rows
    found are stored before they are counted and sorted, so payloads are parsed once.
    """
    watched = bounded_broadcast(
        watch.select("identifier", "kind", trace_hash(F.col("identifier")).alias("trace_id"))
    )
    rows = materialized(incidence(log).join(watched.select("trace_id").distinct(), "trace_id", "left_semi"))
    counts = rows.groupBy("trace_id").agg(F.count(F.lit(1)).alias("entry_count"))
    joined = rows.join(counts, "trace_id").join(watched, "trace_id")
    return joined.select(
        "identifier", "kind", "trace_id", "entry_count", "log_id", "span_id", "created_at", "employee_code"
    ).orderBy("identifier", F.col("created_at").asc_nulls_first(), "log_id")


def session_timeline(raw: DataFrame, digits: int = TRACE_ID_DIGITS) -> DataFrame:
    """Per session id, the entries of every file named with it, merged into one timeline.

    A payload that carries a session id and names files ties those files to
    the session (:func:`session_files`). Each file is followed through the
    log table by its trace id, and the entries of all of a session's files
    are merged: an entry naming several of them appears once, with the
    sorted list of those file names, and identical copies of an entry are
    counted in ``n_copies`` rather than repeated. Rows come in timeline
    order (session, time with unknown times first, entry id).

    Which files of a session an entry names depends on its trace id list alone, so
    that is found once for each distinct list. Entries then meet the sessions of their
    list in one join whose rows are the timeline itself, and no session's
    timeline is ever gathered into one row. What the payloads name is stored first,
    so each is parsed once.
    """
    fields = ("id", "created_at", "span_id", "employee_code", "level", "location", "trace_ids")
    df = _with_session(with_identifiers(raw)).withColumn("trace_ids", trace_ids_text(F.col(IDENTIFIERS), digits))
    parsed = materialized(df.select(*fields, "session_id", "files"))
    pairs = _named_files(parsed).select(
        "session_id", F.col("identifier").alias("file"), trace_hash(F.col("identifier"), digits).alias("trace_id")
    )
    lists = parsed.select("trace_ids").distinct().select("trace_ids", F.explode(tokens(F.col("trace_ids"))).alias("trace_id"))
    named = lists.join(pairs, "trace_id").groupBy("trace_ids", "session_id").agg(F.array_sort(F.collect_set("file")).alias("files"))
    entries = parsed.groupBy(*fields).agg(F.count(F.lit(1)).alias("n_copies"))
    return entries.join(named, "trace_ids").select(
        "session_id", "created_at", F.col("id").alias("log_id"), "span_id", "employee_code", "files", "n_copies"
    ).orderBy("session_id", F.col("created_at").asc_nulls_first(), "log_id", "span_id", "employee_code")
