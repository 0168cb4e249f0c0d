"""Order-dependent computations per key that stay balanced under skew.

A running total or a "previous row" per device is naturally a window
partitioned by device.  When one device carries a large share of all rows,
that window puts the whole device into one task.  These operators split
each key's rows into ordered buckets (by event time or by sequence number):

1. inside a bucket, an ordinary window over ``(key, bucket)`` does the work;
2. a per-bucket summary (one row per key and bucket) carries the totals or
   the last values across bucket boundaries;
3. the summary's own running values come from a window over the key's
   bucket rows; when a key can have very many buckets (sequence numbers
   without bound), they are computed the same way one level up
   (``summary_fanout``), so even such a key is spread over many tasks.
   For time buckets the summary has at most (time span / width) rows per
   key, and one level suffices;
4. the carried values are joined back on ``(key, bucket)``.

Results equal the plain window's; only floating-point sums may differ in
the last bits, since the additions are grouped differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``seconds``-wide slots since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000)).cast("long")


def number_bucket(n: str | Column, width: int) -> Column:
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c / F.lit(width)).cast("long")


# Copies of each key's row that the key's own rows are spread over when they meet.
SALTS = 16


def spread_join(rows: DataFrame, per_key: DataFrame, key: str, bucket: Column, how: str = "inner",
                salts: int = SALTS) -> DataFrame:
    """Join rows to the one row of their key in ``per_key``.

    That row is repeated once per salt and a key's rows are dealt to the salts
    by bucket, so a key that holds a large share of all rows is in many tasks
    even when ``per_key`` is too large to broadcast.
    """
    salted = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return rows.withColumn("_salt", F.pmod(bucket, F.lit(salts))).join(salted, [key, "_salt"], how).drop("_salt")


def previous_values(df: DataFrame, keys: Sequence[str], order: str, bucket: Column,
                    cols: Sequence[str], prefix: str = "prev_",
                    summary_fanout: int | None = None) -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` in the key's previous row by ``order``.

    Rows must be unique in ``(keys, order)``; the first row of a key gets NULL.
    """
    keys = list(keys)
    d = df.withColumn(BUCKET, bucket)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(order)
    d = d.withColumn("_first_in_bucket", F.row_number().over(w_in) == 1)
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w_in))
    # Last row of every bucket, then the last row of the previous non-empty bucket.
    last = d.groupBy(*keys, BUCKET).agg(
        *[F.max_by(c, order).alias(f"_last_{c}") for c in cols])
    carried = _previous_bucket_values(last, keys, [f"_last_{c}" for c in cols],
                                      summary_fanout)
    out = d.join(carried, [*keys, BUCKET], "left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_first_in_bucket"),
                                                F.col(f"_prev__last_{c}"))
                             .otherwise(F.col(prefix + c)))
    return out.drop(BUCKET, "_first_in_bucket", *[f"_prev__last_{c}" for c in cols])


def _previous_bucket_values(last: DataFrame, keys: list[str], cols: list[str],
                            fanout: int | None) -> DataFrame:
    """For each (key, bucket), the ``cols`` of the key's previous bucket row."""
    if fanout is None:
        w1 = Window.partitionBy(*keys).orderBy(BUCKET)
        return last.select(*keys, BUCKET, *[F.lag(c).over(w1).alias(f"_prev_{c}") for c in cols])
    up = "_bucket_up"
    s = last.withColumn(up, F.floor(F.col(BUCKET) / F.lit(fanout)).cast("long"))
    w = Window.partitionBy(*keys, up).orderBy(BUCKET)
    s = s.withColumn("_first_in_up", F.row_number().over(w) == 1)
    for c in cols:
        s = s.withColumn(f"_prev_{c}", F.lag(c).over(w))
    # Across groups of buckets: last bucket row of the previous non-empty group.
    top = s.groupBy(*keys, up).agg(*[F.max_by(c, BUCKET).alias(f"_top_{c}") for c in cols])
    wt = Window.partitionBy(*keys).orderBy(up)
    top = top.select(*keys, up, *[F.lag(f"_top_{c}").over(wt).alias(f"_topprev_{c}")
                                  for c in cols])
    s = s.join(top, [*keys, up], "left")
    return s.select(*keys, BUCKET, *[
        F.when(F.col("_first_in_up"), F.col(f"_topprev_{c}")).otherwise(F.col(f"_prev_{c}"))
        .alias(f"_prev_{c}") for c in cols])


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
                 bucket: Column, sums: dict[str, Column],
                 summary_fanout: int | None = None) -> DataFrame:
    """Add each ``sums`` entry as the key's running sum up to and including the row.

    Rows tying with the current row in ``order`` are included (a RANGE frame),
    so ties get equal totals; ``bucket`` must keep ties in one bucket.
    """
    keys = list(keys)
    order = [order] if isinstance(order, str) else list(order)
    d = df.withColumn(BUCKET, bucket)
    for name, expr in sums.items():
        d = d.withColumn(f"_x_{name}", expr)
    w_in = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    for name in sums:
        d = d.withColumn(f"_in_{name}", F.sum(f"_x_{name}").over(w_in))
    totals = d.groupBy(*keys, BUCKET).agg(
        *[F.sum(f"_x_{name}").alias(f"_t_{name}") for name in sums])
    before = _sums_before_bucket(totals, keys, list(sums), summary_fanout)
    out = d.join(before, [*keys, BUCKET], "left")
    for name in sums:
        out = out.withColumn(name, F.coalesce(F.col(f"_b_{name}"), F.lit(0))
                             + F.coalesce(F.col(f"_in_{name}"), F.lit(0)))
    drop = [BUCKET] + [f"_{p}_{n}" for n in sums for p in ("x", "in", "b")]
    return out.drop(*drop)


def _sums_before_bucket(totals: DataFrame, keys: list[str], names: list[str],
                        fanout: int | None) -> DataFrame:
    """For each (key, bucket), the sums over all earlier buckets of the key."""
    if fanout is None:
        w1 = (Window.partitionBy(*keys).orderBy(BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
        return totals.select(*keys, BUCKET, *[
            F.coalesce(F.sum(f"_t_{n}").over(w1), F.lit(0)).alias(f"_b_{n}") for n in names])
    up = "_bucket_up"
    s = totals.withColumn(up, F.floor(F.col(BUCKET) / F.lit(fanout)).cast("long"))
    w = (Window.partitionBy(*keys, up).orderBy(BUCKET)
         .rowsBetween(Window.unboundedPreceding, -1))
    for n in names:
        s = s.withColumn(f"_win_{n}", F.sum(f"_t_{n}").over(w))
    top = s.groupBy(*keys, up).agg(*[F.sum(f"_t_{n}").alias(f"_ut_{n}") for n in names])
    wt = (Window.partitionBy(*keys).orderBy(up)
          .rowsBetween(Window.unboundedPreceding, -1))
    top = top.select(*keys, up, *[F.sum(f"_ut_{n}").over(wt).alias(f"_ub_{n}") for n in names])
    s = s.join(top, [*keys, up], "left")
    return s.select(*keys, BUCKET, *[
        (F.coalesce(F.col(f"_ub_{n}"), F.lit(0)) + F.coalesce(F.col(f"_win_{n}"), F.lit(0)))
        .alias(f"_b_{n}") for n in names])


def largest_before(df: DataFrame, keys: Sequence[str], order: str, bucket: Column, col: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``col`` among the key's rows strictly before the row by ``order``."""
    keys = list(keys)
    d = df.withColumn(BUCKET, bucket)
    before = Window.partitionBy(*keys, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", F.max(col).over(before))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = d.groupBy(*keys, BUCKET).agg(F.max(col).alias("_most")).select(
        *keys, BUCKET, F.max("_most").over(earlier).alias("_carried"))
    return d.join(per_bucket, [*keys, BUCKET], "left").withColumn(name, F.greatest("_within", "_carried")) \
        .drop(BUCKET, "_within", "_carried")
