"""Exact percentiles and top-k against plain computations."""

from __future__ import annotations

import math
import random

from jobwatch.operators import stats


def test_exact_percentiles_nearest_rank(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice("abc"), rnd.randint(0, 9)) for _ in range(200)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.p50, r.p95) for r in stats.exact_percentiles(df, ["g"], "v", {"p50": 50, "p95": 95}).collect()}
    for g in "abc":
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g] == (n, values[math.ceil(0.5 * n) - 1], values[math.ceil(0.95 * n) - 1])


def test_top_k_per_group_equals_plain_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["t1", "t2", None]), f"r{i}", rnd.choice([None, *range(1, 7)])) for i in range(60)]
    rows += [("ties", f"r{i}", 1) for i in range(40)] + [("nulls", "r", None), ("nulls", None, None)]
    df = spark.createDataFrame(rows, "error_type string, error_reason string, n long")
    for k in (1, 5, 12):
        want = [(*r, 1 + sum(o[0] == r[0] and (o[2] or 0) > (r[2] or 0) for o in rows)) for r in rows]
        got = stats.top_k_per_group(df, ["error_type"], "n", k)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted((r for r in want if r[3] <= k), key=repr)


def test_top_k_with_ties_keeps_boundary_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1)], "job_name string, c long")
    got = sorted((r.job_name, r["rank"]) for r in stats.top_k_with_ties(df, "c", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]
    assert stats.top_k_with_ties(df.limit(0), "c", 2).count() == 0


def test_global_rank_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(7)
    df = spark.createDataFrame([(f"j{i}", float(rnd.randint(0, 30))) for i in range(500)], "k string, s double")
    want = df.withColumn("rank", F.rank().over(Window.orderBy(F.col("s").desc())))
    got = stats.global_rank(df, "s", partitions=6)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
