"""Trace id lists and timestamps as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(trace_ids: Column) -> Column:
    """Tokens of a stored list: split at every single space, empty pieces dropped.

    Order and repeats are kept; null, '' and all-space lists give no tokens.
    """
    return F.filter(F.split(F.coalesce(trace_ids, F.lit("")), " "), lambda t: t != "")


def distinct_tokens(trace_ids: Column) -> Column:
    """Tokens of a list with repeats collapsed, first occurrences kept."""
    return F.array_distinct(tokens(trace_ids))


def has_tokens(trace_ids: Column) -> Column:
    """True when the list holds at least one token (any non-space character)."""
    return F.coalesce(trace_ids.rlike("[^ ]"), F.lit(False))


# ISO 8601 instants accepted by the monitors: date, 'T' or a space, time with up
# to six fractional digits, and an offset '+hh:mm', '-hh:mm' or 'Z'.
INSTANT_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})$"

# The one canonical text form: six fractional digits and offset +00:00.
CANONICAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}\+00:00$"


def parse_instant(text: Column) -> Column:
    """Instant of an ISO 8601 text as a timestamp, or null if it does not parse."""
    matches = text.rlike(INSTANT_PATTERN)
    fraction = F.rpad(F.regexp_extract(text, INSTANT_PATTERN, 4), 6, "0")
    offset = F.regexp_extract(text, INSTANT_PATTERN, 5)
    normal = F.concat(
        F.regexp_extract(text, INSTANT_PATTERN, 1),
        F.lit("T"),
        F.regexp_extract(text, INSTANT_PATTERN, 2),
        F.lit("."),
        fraction,
        F.when(offset == "Z", F.lit("+00:00")).otherwise(offset),
    )
    return F.when(matches, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
