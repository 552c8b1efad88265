"""Timelines against plain walks through made-up runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobwatch import jobs
from jobwatch.plans import timelines
from tests.made_up_runs import is_failed, is_ok, make_runs, minutes, moment, run_frame

ZERO = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_host_peaks_equal_a_minute_by_minute_count(spark, seed):
    runs = [r for r in make_runs(seed, 150) if not (r["end_time"] or "").endswith("07")]
    active = defaultdict(int)
    for r in runs:
        start, end = moment(r["start_time"]), moment(r["end_time"])
        if r["host"] and start and end and end > start:
            for minute in range(int((end - start).total_seconds()) // 60):
                active[r["host"], start + dt.timedelta(minutes=minute)] += 1
    days = defaultdict(list)
    for (host, at), n in active.items():
        days[host, at.date()].append((-n, at))
    want = {(host, day, -min(x)[0], min(x)[1], float(len(x))) for (host, day), x in days.items()}
    got = timelines.host_concurrency_peaks(run_frame(spark, runs)).collect()
    assert {(r.host, r.day, r.peak_runs, r.peak_at, float(r.busy_minutes)) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("days", [1, 6])
def test_incidents_equal_a_walk_through_each_job(spark, days):
    runs = make_runs(3, 300, jobs="abc", days=days)
    want = []
    for job in "abc":
        mine = sorted((r["start_time"], is_ok(r)) for r in runs if r["job_name"] == job and moment(r["start_time"]) and (is_ok(r) or is_failed(r)))
        series = []
        for start, ok in [*mine, (None, True)]:
            if not ok:
                series.append(start)
            elif series:
                wait = start and minutes((moment(start) - moment(series[0])).total_seconds())
                want.append((job, series[0], series[-1], len(series), start, wait))
                series = []
    got = timelines.failure_incidents(run_frame(spark, runs)).collect()
    assert sorted((*r[:5], r[5] if r[5] is None else float(r[5])) for r in got) == sorted(want)
    assert sum(r.failed_runs for r in got) == sum(is_failed(r) and moment(r["start_time"]) is not None for r in runs)


def test_incidents_of_a_job_that_runs_every_second(spark):
    second = F.date_format(F.timestamp_seconds(F.lit(1_796_083_200) + F.col("id")), "yyyyMMddHHmmss")
    status = F.when(F.col("id") % 1000 == 999, "OK").otherwise("NOTOK")
    runs = spark.range(86_400).select(F.lit("poll").alias("job_name"), second.alias("start_time"), status.alias("execution_status"))
    found = timelines.failure_incidents(runs)
    # A window frame that is gone through anew for each row takes the square of a day's runs.
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert found.agg(F.count("*"), F.sum("failed_runs"), F.count("recovered_at")).first()[:] == (87, 86_314, 86)


def test_missed_runs(spark):
    day = dt.date(2026, 12, 1)
    ran = {
        "weekly": [day + dt.timedelta(days=d) for d in (-28, -21, -14, -7, 7, 14)],
        "short": [day + dt.timedelta(days=d) for d in (-21, -14, -7)],
        "stopped": [day + dt.timedelta(days=d) for d in (-26, -19, -12, -5)],
        "before": [day + dt.timedelta(days=d) for d in (-29, -22, -15, -8)],
    }
    rows = [{**make_runs(0, 1)[0], "job_name": job, "start_time": d.strftime("%Y%m%d") + "010203"} for job, all_ in ran.items() for d in all_]
    rows += [rows[0], {**rows[0], "start_time": " "}, {**rows[0], "start_time": None}]
    got = timelines.missed_scheduled_runs(run_frame(spark, rows), dt.date(2026, 12, 31)).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("stopped", dt.date(2026, 12, 3), dt.date(2026, 11, 26), None),
        ("weekly", dt.date(2026, 12, 1), dt.date(2026, 11, 24), dt.date(2026, 12, 8)),
    ]


def test_missed_runs_equal_a_calendar(spark, sf001):
    days = defaultdict(set)
    for r in jobs.unify_runs(spark, sf001).select("job_name", "start_time").collect():
        if at := moment(r.start_time):
            days[r.job_name].add(at.date())
    month = [dt.date(2026, 12, d) for d in range(1, 32)]
    want = {
        (job, d, max(x for x in ran if x < d), min((x for x in ran if x > d), default=None))
        for job, ran in days.items() for d in month
        if d not in ran and all(d - dt.timedelta(days=n) in ran for n in (7, 14, 21, 28))
    }
    assert {tuple(r) for r in jobs.missed_scheduled_runs(spark, sf001).collect()} == want


def test_blacklist_effect(spark):
    log = [("a", "2025-08-10", "added"), ("a", "2025-08-12", "added"), ("a", "2025-08-20", "removed"), ("a", "2025-08-25", "added"), ("b", "2025-08-01", "removed"), ("b", "2025-09-01", "added")]
    log += [("a", "2025-08-11", "Removed"), ("a", "soon", "removed"), ("a", "2025-08-10", "added"), ("c", "2025-08-10", "added"), ("c", "2025-08-10 ", "removed")]
    runs = [{**make_runs(0, 1)[0], "job_name": job, "start_time": f"2025{day}120000", "execution_status": status}
            for job, day, status in [("a", "0710", "OK"), ("a", "0711", "NOTOK"), ("a", "0809", "OK"), ("a", "0810", "notok"), ("a", "0819", "Executing"), ("a", "0820", "Ended Not OK"), ("a", "0918", "OK"), ("a", "0919", "OK"), ("b", "0831", "OK"), ("A", "0831", "OK")]]
    day = dt.date(2025, 8, 10)
    got = timelines.blacklist_effect(run_frame(spark, runs), spark.createDataFrame(log, "job_name string, change_date string, change string"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", day, dt.date(2025, 8, 20), 2, 1, 2, 1, 2, 1),
        ("a", dt.date(2025, 8, 25), None, 4, 2, 2, 0, None, None),
        ("b", dt.date(2025, 9, 1), None, 1, 0, 0, 0, None, None),
        ("c", day, None, 0, 0, 0, 0, None, None),
    ]
