"""Exact discrete percentiles over integer measures, without gathering a group.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so a
hot group lands whole in one task.  Here the value at rank ``ceil(p * n)``
is found from counts only:

1. count rows per (key, value) with partial aggregation;
2. count per (key, coarse bucket of 2**shift values) and take running counts
   over the buckets, so the bucket holding the wanted rank is known;
3. inside that one bucket, take running counts over its distinct values
   (at most 2**shift of them) and pick the first value reaching the rank.

Every step works on counts whose size is bounded by the value range, not by
the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(keys, _v, _c): how often each non-NULL integer value occurs per key."""
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("long").alias("_v"))
    return vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))


def summary_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, min, max and exact mean per key from value counts."""
    return counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"),
        (F.sum((F.col("_v") * F.col("_c")).cast("decimal(38,0)"))
         / F.sum("_c")).cast("double").alias("mean"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      percentiles: dict[str, float], shift: int = 20) -> DataFrame:
    """One row per key with a column per percentile: the smallest value v
    such that at least p of the key's non-NULL values are <= v."""
    return percentiles_from_counts(value_counts(df, keys, value), keys, percentiles, shift)


def percentiles_from_counts(counts: DataFrame, keys: Sequence[str],
                            percentiles: dict[str, float], shift: int = 20) -> DataFrame:
    keys = list(keys)
    counts = counts.withColumn("_b", F.shiftright("_v", shift))
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    targets = totals.crossJoin(F.broadcast(
        counts.sparkSession.createDataFrame([(k, float(p)) for k, p in percentiles.items()],
                                            "_name string, _p double")))
    targets = targets.withColumn("_rank", F.ceil(F.col("_p") * F.col("_n")).cast("long"))
    targets = targets.withColumn("_rank", F.greatest(F.col("_rank"), F.lit(1)))
    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    buckets = buckets.withColumn("_cum", F.sum("_bc").over(wb))
    buckets = buckets.withColumn("_before", F.col("_cum") - F.col("_bc"))
    hit = (targets.join(buckets, keys)
           .where((F.col("_before") < F.col("_rank")) & (F.col("_cum") >= F.col("_rank")))
           .select(*keys, "_name", "_rank", "_b", "_before"))
    inside = hit.join(counts, [*keys, "_b"])
    wv = (Window.partitionBy(*keys, "_name").orderBy("_v")
          .rowsBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("_vcum", F.col("_before") + F.sum("_c").over(wv))
    picked = (inside.where(F.col("_vcum") >= F.col("_rank"))
              .groupBy(*keys, "_name").agg(F.min("_v").alias("_value")))
    out = (picked.groupBy(*keys).pivot("_name", list(percentiles))
           .agg(F.first("_value")))
    return out
