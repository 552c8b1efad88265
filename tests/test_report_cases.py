"""Hand-worked cases of the report datasets."""

from __future__ import annotations

import datetime as dt

from jobwatch.operators.runs import filter_recent_months
from jobwatch.plans import reports


def test_latest_reservation_keeps_ties_with_original_text(spark):
    inv = spark.createDataFrame(
        [("5//3/2022", "F-DIA01", "T1", "r1"), ("05/03/20222", "f-dia01", "T2", None),
         ("01/01/2021", "F-DIA01", "T3", "r3"), ("n/a", "F-DIA01", "T4", "r4"), ("n/a", "F-X", "T5", "r5")],
        "reservation_date string, folder string, scrum_team string, responsible string",
    )
    got = sorted(tuple(r) for r in reports.latest_folder_reservation(inv).collect())
    assert got == [("F-DIA01", "5//3/2022", "T1", "r1"), ("f-dia01", "05/03/20222", "T2", None)]


def test_dependency_without_hyphen_has_no_father(spark):
    catalog = spark.createDataFrame(
        [(1, "LOAD01", "F"), (2, "LOAD02", "F")], "job_id long, job_name string, folder string"
    )
    params = spark.createDataFrame(
        [(2, "Incondition", "LOAD01"), (2, "incondition", "load01-TO-LOAD02"), (2, "Outcondition", "LOAD02-X"),
         (9, "Incondition", "LOAD01-TO-X")],
        "job_id long, param_type string, param_name string",
    )
    got = sorted((tuple(r) for r in reports.job_dependencies(catalog, params).collect()), key=repr)
    assert got == sorted([(None, None, None, 2, "LOAD02", "F"), (1, "LOAD01", "F", 2, "LOAD02", "F")], key=repr)


def test_recent_months_window(spark):
    runs = spark.createDataFrame([("20230930120000",), ("20231001000000",)], "start_time string")
    got = [r.start_time for r in filter_recent_months(runs, dt.date(2024, 1, 31), 4).collect()]
    assert got == ["20231001000000"]


def test_blacklist_flag_needs_a_date(spark):
    from jobwatch.functions import columns as C

    df = spark.createDataFrame([(None,), ("2026-01-01",), ("",)], "d string")
    assert [r.f for r in df.select(C.blacklist_flag("d").alias("f")).collect()] == ["No", "Si", "Si"]


def test_candidates_need_owned_type_and_matching_day(spark):
    report = spark.createDataFrame(
        [("Proyectos", "J1", "20261211010000"), ("Otros", "J1", "20261211010000"),
         ("Reliability", "j1", "20261211230000"), ("Proyectos", "J1", "20261210010000")],
        "execution_type string, job_name string, start_time string",
    )
    days = spark.createDataFrame([("J1", dt.date(2026, 12, 11))], "job_name string, start_time date")
    got = sorted(tuple(r) for r in reports.blacklist_candidates(report, days).collect())
    assert got == [("Proyectos", "J1", "20261211010000"), ("Reliability", "j1", "20261211230000")]
