"""Latest-version selection for bars keyed by (ticker, date).

Bar versions come from the bulk history and from later update lines. For
each key the winner is the update with the latest ``received_at`` (ties to
the larger ``update_id``). History records count as older than every update,
and among them the larger ``record_id`` wins.

The choice is a ``max_by`` aggregate over a rank struct. Its map-side
partial step keeps one candidate per key and task before the shuffle, so a
key with very many versions never lands whole on one reducer. Because the
rank is a total order, the result does not depend on how versions are
grouped: merging all updates at once, one batch at a time, or the same batch
twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = ("open", "high", "low", "close", "volume")
MERGED_COLUMNS = ["ticker", "date", *PAYLOAD, "source", "source_id", "received_at"]

_OLDEST = "0001-01-01 00:00:00"


def history_versions(typed_history: DataFrame) -> DataFrame:
    """History records as bar versions (``source='history'``)."""
    return typed_history.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date", *PAYLOAD, F.lit("history").alias("source"),
        F.col("record_id").alias("source_id"), F.lit(None).cast("timestamp").alias("received_at"))


def update_versions(typed_updates: DataFrame) -> DataFrame:
    """Update lines as bar versions (``source='update'``)."""
    return typed_updates.where(F.col("ticker").isNotNull() & F.col("date").isNotNull()).select(
        "ticker", "date", *PAYLOAD, F.lit("update").alias("source"),
        F.col("update_id").alias("source_id"), F.col("received_at"))


def version_rank() -> Column:
    """Total order of versions: updates over history, then arrival, then id."""
    is_update = (F.col("source") == F.lit("update")).cast("int")
    arrived = F.coalesce(F.col("received_at"), F.to_timestamp(F.lit(_OLDEST)))
    return F.struct(is_update.alias("u"), arrived.alias("t"), F.col("source_id").alias("i"))


def latest_versions(versions: DataFrame, columns: Sequence[str] = (*PAYLOAD, "source", "source_id", "received_at")) -> DataFrame:
    """One row per (ticker, date): the highest-ranked version, with those of its ``columns``."""
    payload = F.struct(*[F.col(c) for c in columns])
    best = versions.groupBy("ticker", "date").agg(F.max_by(payload, version_rank()).alias("_v"))
    return best.select("ticker", "date", *[F.col(f"_v.{c}").alias(c) for c in columns])


def upsert(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming versions into a merged bar table (same columns).

    Existing keys take the incoming version when it ranks higher; new keys are
    inserted.
    """
    cols = MERGED_COLUMNS
    return latest_versions(current.select(*cols).unionByName(incoming.select(*cols)))
