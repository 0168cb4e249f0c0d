"""Recombining the five feeds into one wide row per device tick."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("device_id", "timestamp")


def prefixed(df: DataFrame, feed: str) -> DataFrame:
    """Key columns as they are, every other column renamed <feed>_<column>."""
    return df.select(*KEYS, *[F.col(c).alias(f"{feed}_{c}") for c in df.columns if c not in KEYS])


def join_feeds(frames: dict[str, DataFrame]) -> DataFrame:
    """Inner join of the feeds on (device_id, timestamp); NULL keys never match.

    All joins share the same keys, so each input is shuffled once by
    (device_id, timestamp) and the chain of joins reuses that partitioning.
    The keys include the event time, so a busy device is spread over many
    partitions.
    """
    out = None
    for name, df in frames.items():
        side = prefixed(df.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()),
                        name)
        out = side if out is None else out.join(side, list(KEYS), "inner")
    return out
