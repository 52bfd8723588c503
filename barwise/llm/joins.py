"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that are sent to every executor at most, some tens of MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows``; beyond, Spark plans the join."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
