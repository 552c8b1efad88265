"""The run clock: the report day (``as_of``) and the audit stamp (``now``).

A monitoring run covers everything landed up to the last fetch day. By
default ``as_of`` is the day of the latest landed page or export, and ``now``
is midnight after it, when the day's run takes place. The settings
``jobwatch.as_of`` (yyyy-MM-dd) and ``jobwatch.now`` (yyyy-MM-dd HH:mm:ss)
override them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jobwatch.sources.tables import is_written, table_path


@dataclass(frozen=True)
class Clock:
    as_of: dt.date
    now: dt.datetime

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)


def _latest_landing(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    latest = None
    for table, column in (("feed_pages", "fetched_at"), ("definition_files", "landed_at")):
        path = table_path(data_dir, table)
        if not is_written(spark, path):
            continue
        v = spark.read.parquet(path).agg(F.max(column)).first()[0]
        if v is not None and (latest is None or v > latest):
            latest = v
    return latest


def run_clock(spark: SparkSession, data_dir: str) -> Clock:
    as_of_conf = spark.conf.get("jobwatch.as_of", None)
    now_conf = spark.conf.get("jobwatch.now", None)
    if as_of_conf:
        as_of = dt.date.fromisoformat(as_of_conf)
    else:
        latest = _latest_landing(spark, data_dir)
        if latest is None:
            raise ValueError(f"no landed pages or exports under {data_dir}; set jobwatch.as_of")
        as_of = latest.date()
    now = (
        dt.datetime.fromisoformat(now_conf)
        if now_conf
        else dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    )
    return Clock(as_of, now)
