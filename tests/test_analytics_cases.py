"""Hand-built cases for datasets whose stored tables rarely produce rows."""

from __future__ import annotations

import datetime as dt

from jobwatch.plans import analytics

RUN_SCHEMA = (
    "job_id long, job_name string, order_id string, folder string, application string, sub_application string, "
    "order_date string, start_time string, end_time string, host string, run_as string, execution_status string, "
    "source_origin string, create_date timestamp_ntz, update_date timestamp_ntz"
)


def run(name, oid, start, status="OK"):
    return (1, name, oid, "F", "A", "S", start[:8], start, " ", "h", "r", status, "AJF", None, None)


def test_jobs_without_runs(spark):
    catalog = spark.createDataFrame([(1, "J1", "F"), (2, "J2", "F"), (3, "J2", "G"), (4, "j1", "F")],
                                    "job_id long, job_name string, folder string")
    runs = spark.createDataFrame([run("J1", "o1", "20261201000000")], RUN_SCHEMA)
    got = sorted(tuple(r) for r in analytics.jobs_without_runs(catalog, runs).collect())
    assert got == [(2, "J2", "F"), (3, "J2", "G"), (4, "j1", "F")]


def test_feed_history_gaps(spark):
    active = spark.createDataFrame(
        [run("J1", "o1", "20261228100000"), run("J2", "o2", "20261229235959"), run("J3", "o3", "20261230000000"),
         run("J4", "o4", " "), run("J5", "O5", "20261201000000", "NOTOK")],
        RUN_SCHEMA,
    )
    history = spark.createDataFrame([run("j5", "o5", "20261201000000")], RUN_SCHEMA)
    got = sorted(tuple(r) for r in analytics.feed_history_gaps(active, history, dt.date(2026, 12, 31)).collect())
    assert got == [("J1", "o1", "20261228", "20261228100000", "OK"), ("J2", "o2", "20261229", "20261229235959", "OK")]


def test_stale_blacklist_entries(spark):
    blacklist = spark.createDataFrame(
        [("J1", "2026-01-01"), ("J1", "2026-03-01"), ("J2", None), ("j3", "x"), (None, "y")],
        "job_name string, register_date string",
    )
    runs = spark.createDataFrame(
        [run("J1", "o1", "20261205000000", "NOTOK"), run("J2", "o2", "20261105000000", "Ended Not OK"),
         run("J3", "o3", "20261210000000", "OK")],
        RUN_SCHEMA,
    )
    got = sorted(tuple(r) for r in analytics.stale_blacklist_entries(blacklist, runs, dt.date(2026, 12, 31)).collect())
    assert got == [("J2", None, dt.date(2026, 11, 5)), ("j3", "x", None)]


def test_unowned_failures_count_every_run_once(spark):
    start = "20261205000000"
    runs = spark.createDataFrame(
        [run("J1", "o1", start, "NOTOK"), run("J1", "o2", start, "NOTOK"), run("J1", "o3", start), run("J2", "o4", start, "NOTOK"),
         run("J3", "o5", start, "NOTOK"), run("J3", "o6", "20261206000000", "NOTOK"), run("J4", "o7", "20261105000000", "NOTOK")],
        RUN_SCHEMA,
    )
    inventory = spark.createDataFrame([("j2", "T"), ("J1", None)], "job_name string, scrum_team string")
    temporary = spark.createDataFrame([("J3", "20261205", "T")], "job_name string, execution_date string, scrum_team string")
    folders = spark.createDataFrame([("G", "T"), ("F", None)], "folder string, scrum_team string")
    got = sorted(tuple(r) for r in analytics.unowned_failures(runs, inventory, temporary, folders, dt.date(2026, 12, 31)).collect())
    assert got == [("202611", "F", 1, 1), ("202612", "F", 3, 2)]
