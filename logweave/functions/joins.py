"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a lookup side may hold to be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(side: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for broadcast if it holds at most ``limit`` rows, else unchanged.

    The count runs once, on the small side only; a side over the limit is
    joined by shuffle like any other.
    """
    return F.broadcast(side) if side.count() <= limit else side
