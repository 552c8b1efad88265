"""Hand-worked cases for the column expressions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobwatch.functions import columns as C


def one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))
    return df.select(expr.alias("v")).first()[0]


@pytest.mark.parametrize(
    "start,end,minutes,packed",
    [
        ("20240115100010", "20240115100040", "0.50", "0.50"),
        ("20240115100000", "20240115100500", "5.00", "8.33"),
        ("20240115105930", "20240115110030", "1.00", "68.33"),
        ("20240115235900", "20240116000100", "2.00", "12736.67"),
        ("20240115100000", " ", None, None),
        ("20240115100500", "20240115100000", "-5.00", "-8.33"),
        (None, "20240115100000", None, None),
        ("2024011510000", "20240115100000", None, None),
    ],
)
def test_run_minutes(spark, start, end, minutes, packed):
    got = one(spark, C.run_minutes("s", "e"), s=start, e=end)
    got_packed = one(spark, C.run_minutes("s", "e", packed=True), s=start, e=end)
    assert got == (Decimal(minutes) if minutes else None)
    assert got_packed == (Decimal(packed) if packed else None)


@pytest.mark.parametrize(
    "value,expected",
    [
        ("abcd-pe-x -o 1", ""),  # marker at position 5
        ("run -jn abcd-pe-load-01 -o 20240115", "abcd-pe-load-01"),
        ("launch -jn kzdb-gl-carga -o %%ODATE", "kzdb-gl-carga"),
        ("LAUNCH -JN KZDB-PE-CARGA -O X", "KZDB-PE-CARGA"),
        ("launch -jn aaaa-gl-x -o y -jn bbbb-pe-z -o w", "bbbb-pe-z"),
        ("nothing here", None),
    ],
)
def test_config_name_from_param(spark, value, expected):
    assert one(spark, C.config_name_from_param("v"), v=value) == expected


@pytest.mark.parametrize(
    "cmd,expected",
    [
        ("x --transferId abc123 -n y", "abc12"),
        ("x --transferId abc123", ""),
        ("x --transferId daily-news --namespace y", "dai"),
        ("copy --transferId abc123 --namespace x", "abc123"),
        ("sh run.sh", None),
        (None, None),
    ],
)
def test_transfer_id_from_command(spark, cmd, expected):
    assert one(spark, C.transfer_id_from_command("c"), c=cmd) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("5//3/2022", dt.date(2022, 3, 5)),
        ("05/03/20222", dt.date(2022, 3, 5)),
        ("01/01/2021", dt.date(2021, 1, 1)),
        ("n/a", None),
        ("", None),
        ("5/3/22", None),
        ("5/3/2022x", None),
        ("31/2/2022", None),
    ],
)
def test_repair_date(spark, text, expected):
    assert one(spark, C.repair_date("d"), d=text) == expected


@pytest.mark.parametrize(
    "sub,folder,name,expected",
    [
        ("hdfs", "F-DIA01", "X", "HDFS"),
        ("hdfs", "F-DIA03", "X", "APX"),
        ("HAMMUR-X", "F-DIA03", "X", "Hammurabi"),
        ("trans", "F", "X", "Otros"),
        ("TRANSF-SFTP", "F", "X", "Data X"),
        ("ingesta-x", "F", "X", "Ingesta/Procesamiento"),
        ("X-INGESTA", "F", "X", "Otros"),
        (None, None, "JCP000001", "Ingesta/Procesamiento"),
        (None, None, "JVP000001", "Hammurabi"),
        (None, None, None, "Otros"),
    ],
)
def test_execution_category(spark, sub, folder, name, expected):
    assert one(spark, C.execution_category("s", "f", "n"), s=sub, f=folder, n=name) == expected


@pytest.mark.parametrize(
    "folder,report,aging",
    [("F-DIA01", "Diaria", "Diario"), ("f-day", "Diaria", None), ("X-MON", "Mensual", None),
     ("X-men", "Mensual", "Mensual"), ("TMP", "Temporal", None), (None, "Otros", None)],
)
def test_folder_frequency(spark, folder, report, aging):
    from jobwatch.functions import rules as R

    assert one(spark, C.folder_frequency("f"), f=folder) == report
    assert one(spark, C.folder_frequency("f", R.AGING_FREQUENCY_RULES, None), f=folder) == aging


@pytest.mark.parametrize(
    "cond,expected", [("LOAD01-TO-LOAD02", "LOAD01"), ("LOAD01", ""), ("-X", ""), (None, None)]
)
def test_predecessor_name(spark, cond, expected):
    assert one(spark, C.predecessor_name("c"), c=cond) == expected


@pytest.mark.parametrize("text,expected", [("3", 3), ("n/a", None), ("", None), ("300", None), ("-5", -5), ("1.5", None)])
def test_parse_max_wait(spark, text, expected):
    assert one(spark, C.parse_max_wait("m"), m=text) == expected


def test_recent_periods_and_range():
    assert C.recent_periods(dt.date(2024, 1, 31), 4) == ["202401", "202312", "202311", "202310"]
    assert C.recent_periods(dt.date(2026, 12, 31), 1) == ["202612"]


def test_in_periods_matches_prefix(spark):
    periods = C.recent_periods(dt.date(2024, 1, 31), 4)
    rows = [("20230930235959",), ("20231001000000",), ("20240131",), ("20261A",), ("2024",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r.s for r in df.where(C.in_periods(F.col("s"), periods)).collect()]
    assert got == ["20231001000000", "20240131"]


def test_days_in_blacklist(spark):
    assert one(spark, C.days_in_blacklist("d", dt.date(2026, 12, 31)), d="2026-12-01") == 30
    assert one(spark, C.days_in_blacklist("d", dt.date(2026, 12, 31)), d="pendiente") is None
