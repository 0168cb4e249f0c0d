"""Record-contract audits, key drift and quarantine of bad messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import FEEDS
from fleetlake.operators import audit
from fleetlake.operators.reconcile import reconcile
from fleetlake.plans.common import all_declared, log_source, messages
from fleetlake.session import new_run_dir
from fleetlake.streaming.jobs import land_valid_messages
from fleetlake.streaming.lake import LakeLayout, read_landed


def audit_feed_contract(spark: SparkSession, root: str) -> DataFrame:
    """Every feed message's contract status and the problems found."""
    return audit.audit_feed_contract(messages(spark, root)).select(
        "topic", "partition", "offset", "status", "problems")


def payload_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per topic, every JSON key producers send, how often, and whether each schema profile
    reads it."""
    return audit.payload_key_drift(messages(spark, root))


def quarantine_bad_messages(spark: SparkSession, root: str,
                            lake_root: str | None = None) -> DataFrame:
    """Land contract-valid messages in the five feed tables and quarantine the rest.

    Running again on the same ``lake_root`` adds only messages not seen before.
    """
    layout = LakeLayout(lake_root or new_run_dir(spark, "quarantine"))
    return land_valid_messages(spark, log_source(root), layout)


def reconcile_lake_with_broker(spark: SparkSession, root: str, lake_root: str) -> DataFrame:
    """Rows a lake lost or landed twice, per feed and day, measured against the broker log."""
    layout = LakeLayout(lake_root)
    return reconcile(all_declared(spark, root), {f.name: read_landed(spark, layout, f) for f in FEEDS})
