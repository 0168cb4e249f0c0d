"""Rebuilding a landed table whose declared columns lost fields that the producers send.

The declared incident and weather schemas do not read every field.  As far as
the broker still holds the messages, the lost fields can be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import Feed
from fleetlake.functions.json_fields import decode_position
from fleetlake.operators.ingest import ingest, parse_records
from fleetlake.sources.staging import stage
from fleetlake.streaming.lake import LakeLayout, land_feeds


def widened(landed: DataFrame, feed: Feed) -> DataFrame:
    """Declared rows under the complete columns; fields that were not read are NULL."""
    rows = landed
    if feed.has_location:
        latitude, longitude = decode_position("location")
        rows = rows.withColumn("latitude", latitude).withColumn("longitude", longitude)
    types = {f.name: f.dataType for f in feed.schema("complete")}
    return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(types.get(c, "double")).alias(c)
                         for c in feed.columns("complete")])


def restore_lost_fields(spark: SparkSession, source: str, messages: DataFrame, layout: LakeLayout, feed: Feed) -> DataFrame:
    """Rebuild a feed's table with all its fields, one row per landed row.

    ``messages`` are those the broker still holds, all of which ``source`` can
    deliver.  Each gives its complete row; landed rows without a message
    keep what they have.  Rows are matched by value, as often as they occur, so
    copies of a message are told apart by number.

    The feed's landing must be stopped.  This job lands what is left, and from
    then on the landing keeps the complete columns.  If messages arrive in
    between, it stops before anything changes.  A table that is complete already
    stays as it is.
    """
    table = layout.table(spark, feed)
    if table.profile == "complete":
        return table.read()
    land_feeds(spark, source, layout, (feed,))
    landed = table.read()
    columns = feed.columns("declared")
    old = ingest(messages, feed, keep=("value",)).select(F.struct(*columns).alias("landed"), "value")
    held = stage(parse_records(old, feed, "complete", keep=("landed",)), "held-messages")
    as_landed = held.select("landed.*").select(*columns)
    if not as_landed.exceptAll(landed).isEmpty():
        raise RuntimeError(f"messages of {feed.topic} arrived that have not landed; nothing was changed, run again")
    older = widened(landed.exceptAll(as_landed), feed)
    table.replace([], held.select(*feed.columns("complete")).unionByName(older), profile="complete")
    return table.read()
