"""Approximate summaries stay within their stated error of the exact values."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from jobwatch import jobs
from jobwatch.functions import columns as C
from pyspark.sql import functions as F


def failed_runs(spark, d):
    runs = jobs._unified(spark, d)
    return runs.where(F.coalesce(C.is_failed("execution_status"), F.lit(False)))


def test_distinct_failing_jobs_per_month(spark, sf001):
    exact = {
        r.period: r.n
        for r in failed_runs(spark, sf001)
        .groupBy(C.start_period("start_time").alias("period"))
        .agg(F.countDistinct("job_name").alias("n"))
        .collect()
    }
    got = {r.period: r.failed_jobs for r in jobs.approx_failing_jobs_per_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert got[p] == n if n <= 100 else abs(got[p] - n) <= 0.05 * n


def test_runtime_percentile_ranks(spark, sf001):
    durations = defaultdict(list)
    for r in jobs.run_categories(spark, sf001).where("execution_time is not null").collect():
        durations[r.job_name].append(r.execution_time)
    got = jobs.approx_runtime_percentiles(spark, sf001).collect()
    assert len(got) == len(durations)
    for r in got:
        values = sorted(durations[r.job_name])
        n = len(values)
        assert r.n == n
        for x, est in ((50, r.p50), (95, r.p95)):
            exact_rank = math.ceil(x * n / 100)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


def test_heavy_hitters(spark, sf001):
    counts = Counter(r.job_name for r in failed_runs(spark, sf001).select("job_name").collect())
    total = sum(counts.values())
    got = {r.job_name: r.est_failed for r in jobs.approx_top_failing_jobs(spark, sf001).collect()}
    for j, f in counts.items():
        if f > 0.005 * total:
            assert j in got
        if f < 0.004 * total:
            assert j not in got
    for j, est in got.items():
        assert abs(est - counts[j]) <= 0.001 * total
