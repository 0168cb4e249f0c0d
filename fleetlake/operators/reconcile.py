"""Comparing landed tables with what the broker log should have given."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(expected: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """Rows expected, landed, missing and surplus per feed and UTC day of event time.

    The two sides of a feed are compared as multisets of whole rows, NULL
    equal to NULL.  Equal rows are counted before the shuffle, so very many
    copies of one row cost no more than one.
    """
    parts = []
    for feed, want in expected.items():
        columns = want.columns
        both = want.withColumn("_side", F.lit(1)).unionByName(
            landed[feed].select(*columns).withColumn("_side", F.lit(-1)))
        rows = both.groupBy(*columns).agg(F.count_if(F.col("_side") == 1).alias("_want"),
                                          F.count_if(F.col("_side") == -1).alias("_have"))
        over = F.col("_have") - F.col("_want")
        parts.append(rows.groupBy(F.lit(feed).alias("feed"), F.to_date("timestamp").alias("event_day")).agg(
            F.sum("_want").alias("expected_rows"), F.sum("_have").alias("landed_rows"),
            F.sum(F.greatest(-over, F.lit(0))).alias("missing"),
            F.sum(F.greatest(over, F.lit(0))).alias("surplus")))
    return reduce(DataFrame.unionAll, parts)
