import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators.quantiles import exact_percentiles
from fleetlake.operators.sequence import number_bucket, previous_values, running_sums


def _rows(n_hot=400, n_small=30, seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot key with most rows, plus small keys; values include NULLs.
    for i in range(n_hot):
        rows.append(("hot", i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.random()])))
    for k in range(n_small):
        for i in range(rnd.randint(1, 5)):
            rows.append((f"k{k}", i * 10, rnd.random()))
    return rows


def test_previous_values_equal_plain_lag(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v double").dropDuplicates(["k", "t"])
    got = previous_values(df, ["k"], "t", number_bucket("t", 16), ["v", "t"], summary_fanout=4)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"))
    j = got.join(want, ["k", "t"])
    assert j.count() == df.count()
    bad = j.where(~F.col("prev_v").eqNullSafe(F.col("pv")) | ~F.col("prev_t").eqNullSafe(F.col("pt")))
    assert bad.count() == 0


def test_running_sums_equal_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v double")
    got = running_sums(df, ["k"], "t", number_bucket("t", 16),
                       {"s": F.coalesce("v", F.lit(0.0)), "n": F.lit(1).cast("long")},
                       summary_fanout=4)
    w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "t", "v", F.sum(F.coalesce("v", F.lit(0.0))).over(w).alias("ws"),
                     F.count(F.lit(1)).over(w).alias("wn"))
    got_rows = sorted((r.k, r.t, r.n, round(r.s, 9)) for r in got.collect())
    want_rows = sorted((r.k, r.t, r.wn, round(r.ws, 9)) for r in want.collect())
    assert got_rows == want_rows


def test_exact_percentiles_equal_sorting(spark):
    rnd = random.Random(3)
    rows = [("a", rnd.randint(-50, 10_000_000)) for _ in range(500)] + \
           [("b", 5), ("b", 5), ("b", 7)] + [("c", rnd.randint(0, 3)) for _ in range(40)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: (r.p50, r.p95) for r in
           exact_percentiles(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}, shift=6).collect()}
    for key in "abc":
        vals = sorted(v for k, v in rows if k == key)
        n = len(vals)
        import math
        want = (vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.95 * n) - 1])
        assert got[key] == want


def test_single_level_summary_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v double").dropDuplicates(["k", "t"])
    got = previous_values(df, ["k"], "t", number_bucket("t", 16), ["v"])
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("pv"))
    assert got.join(want, ["k", "t"]).where(~F.col("prev_v").eqNullSafe(F.col("pv"))).count() == 0
    sums = running_sums(df, ["k"], "t", number_bucket("t", 16), {"n": F.lit(1).cast("long")})
    w2 = w.rangeBetween(Window.unboundedPreceding, 0)
    want2 = df.select("k", "t", F.count(F.lit(1)).over(w2).alias("wn"))
    assert sums.join(want2, ["k", "t"]).where("n != wn").count() == 0


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                               st.integers(0, 400),
                               st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
                     min_size=1, max_size=120),
       width=st.integers(1, 50), fanout=st.one_of(st.none(), st.integers(1, 4)))
def test_bucketed_operators_match_plain_windows(spark, rows, width, fanout):
    df = spark.createDataFrame(rows, "k string, t long, v double").dropDuplicates(["k", "t"])
    got = previous_values(df, ["k"], "t", number_bucket("t", width), ["v"], summary_fanout=fanout)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("pv"))
    assert got.join(want, ["k", "t"]).where(~F.col("prev_v").eqNullSafe(F.col("pv"))).count() == 0
    sums = running_sums(df, ["k"], "t", number_bucket("t", width),
                        {"n": F.lit(1).cast("long")}, summary_fanout=fanout)
    want2 = df.select("k", "t", F.count(F.lit(1)).over(
        w.rangeBetween(Window.unboundedPreceding, 0)).alias("wn"))
    assert sums.join(want2, ["k", "t"]).where("n != wn").count() == 0


def test_staging_area_deletes_what_it_staged(spark):
    import os

    from fleetlake.session import local_path, work_root
    from fleetlake.sources.staging import stage, staging_area
    folder = local_path(work_root(spark))
    before = set(os.listdir(folder))
    with staging_area(spark):
        assert stage(spark.range(3), "numbers").count() == 3
        assert set(os.listdir(folder)) > before
    assert set(os.listdir(folder)) == before
