"""Learned scores: the failure-risk model beats the job-rate baseline on unseen runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from jobwatch import jobs
from jobwatch.functions import columns as C
from jobwatch.plans import risk


def auc(labels, scores):
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_scores = scores[order]
    i = 0
    while i < len(scores):  # average ranks over ties
        j = i
        while j + 1 < len(scores) and sorted_scores[j + 1] == sorted_scores[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_failure_risk_beats_the_job_rates(spark, sf001):
    """Both Decembers are scored; the archive shows failures in bad weeks, on bad hosts and at bad hours."""
    key = ["job_name", "order_id", "order_date", "start_time"]
    scores = jobs.failure_risk_model(spark, sf001)
    archive = spark.read.parquet(f"{sf001}/run_archive.parquet")
    failed = F.coalesce(C.is_failed("execution_status"), F.lit(False))
    finished = failed | F.coalesce(C.is_succeeded("execution_status"), F.lit(False))
    labelled = archive.where(finished).select(*key, failed.cast("double").alias("label"))
    train = labelled.where("start_time < '202512'")
    rates = train.groupBy("job_name").agg(F.avg("label").alias("rate"))
    december = labelled.where("start_time >= '202512'").join(rates, "job_name", "left").join(scores, key)
    rows = december.fillna(train.agg(F.avg("label")).first()[0], ["rate"]).collect()
    current = jobs.unify_runs(spark, sf001).where(finished & F.col("start_time").startswith("202612"))
    assert len(rows) == labelled.where("start_time >= '202512'").count()
    assert scores.count() == len(rows) + current.count()
    assert scores.where("p_fail is null or p_fail < 0 or p_fail > 1").isEmpty()
    reached = auc([r.label for r in rows], [r.p_fail for r in rows])
    assert reached >= 0.6 and reached >= auc([r.label for r in rows], [r.rate for r in rows])


def test_outcomes_count_only_from_the_day_after_they_are_known(spark):
    runs = [("a", "1", "20251101", "20251101100000", "20251103100000", "h", "NOTOK"), *(("a", str(d), f"202511{d:02d}", f"202511{d:02d}110000", f"202511{d:02d}110500", "h", "OK") for d in range(2, 7))]
    schema = "job_name string, order_id string, order_date string, start_time string, end_time string, host string, execution_status string"
    frame = spark.createDataFrame(runs, schema)
    catalog = spark.createDataFrame([(1, "a", "n")], "job_id long, job_name string, node_id string")
    labelled = risk.labelled_runs(frame, frame.limit(0), catalog)
    known = {r.start_day: (r.job_name_failed_all, r.job_name_n_all, r.job_name_n_3) for r in risk._earlier_outcomes(labelled, ["job_name"], (3,), "job_name").collect()}
    first = min(known)
    assert [known[first + d] for d in range(6)] == [(0, 0, 0), (0, 0, 0), (0, 1, 1), (1, 3, 3), (1, 4, 4), (1, 5, 4)]


def test_runtime_anomalies_flag_outliers(spark, sf001):
    flagged = jobs.runtime_anomaly_model(spark, sf001)
    rows = flagged.where("is_anomaly").limit(50).collect()
    assert all(r.execution_time > r.upper_fence or r.execution_time < r.lower_fence for r in rows)
    assert flagged.count() > 0


def test_blacklist_ranking_covers_jobs(spark, sf001):
    ranked = jobs.blacklist_risk_ranking(spark, sf001)
    got = ranked.collect()
    assert len(got) == len({r.job_name for r in got})
    assert min(r.risk_rank for r in got) == 1
    assert all(0.0 <= r.risk_score <= 1.0 for r in got)
