"""Operators over run tables.

A run is keyed by (job_name, order_id, order_date, start_time). The history
feed lists every attempt; the active feed lists one row per order for the
last weeks. Both are stored with the same 15 columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import columns as C

RUN_KEY = ["job_name", "order_id", "order_date", "start_time"]
ORDER_KEY = ["job_name", "order_id", "order_date"]

RUN_COLUMNS = [
    "job_id", "job_name", "order_id", "folder", "application", "sub_application", "order_date",
    "start_time", "end_time", "host", "run_as", "execution_status", "source_origin",
    "create_date", "update_date",
]


def ci_key_columns(df: DataFrame, cols: Sequence[str], prefix: str = "_k_") -> DataFrame:
    """Adds case-folded copies of key columns, named ``prefix + col``."""
    return df.withColumns({f"{prefix}{c}": C.ci(c) for c in cols})


def ci_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Equality of case-folded keys; a null key matches nothing."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (C.ci(left[c]) == C.ci(right[c]))
    return cond


def unify_runs(history: DataFrame, active: DataFrame) -> DataFrame:
    """All history rows plus the active rows whose attempt history lacks.

    Attempts compare on the run key ignoring case; history wins when both
    feeds hold the same attempt. Callers that only need some months may
    filter both inputs on start_time first: matching attempts share their
    start month, so the result for those months is the same and far less
    history is shuffled.
    """
    h = history.select(*RUN_COLUMNS)
    a = active.select(*RUN_COLUMNS)
    # Only history attempts starting at or after the earliest active start can
    # match one; the bound is a scalar subquery, so the full history is read
    # for the union but only its recent keys are shuffled for the anti join.
    # Runs that wait to start have a blank start time, which bounds nothing.
    blank = F.trim(F.col("start_time")) == ""
    earliest = a.where(~blank).select(F.min(C.ci("start_time"))).scalar()
    recent = h.where(blank | (C.ci("start_time") >= earliest))
    hk = recent.select(*[C.ci(c).alias(f"_k_{c}") for c in RUN_KEY])
    ak = ci_key_columns(a, RUN_KEY)
    fresh = ak.join(hk, [f"_k_{c}" for c in RUN_KEY], "left_anti").select(*RUN_COLUMNS)
    return h.unionByName(fresh)


def filter_failed(runs: DataFrame) -> DataFrame:
    return runs.where(C.is_failed("execution_status"))


def filter_recent_months(runs: DataFrame, as_of: dt.date, months: int) -> DataFrame:
    """Runs starting in the last ``months`` calendar months, the current one included."""
    return runs.where(C.in_periods("start_time", C.recent_periods(as_of, months)))


def filter_start_range(runs: DataFrame, start: str, end: str) -> DataFrame:
    """Runs whose start day (first 8 characters, as text) lies in [start, end]."""
    day = C.start_day_text("start_time")
    return runs.where(
        (F.col("start_time") >= F.lit(start))
        & (F.length("start_time") >= 8)
        & (day >= F.lit(start))
        & (day <= F.lit(end))
    )


def attach_job_id(df: DataFrame, catalog: DataFrame, missing: int | None = -1) -> DataFrame:
    """Job id by exact name, one per name (the least when a name has several).

    Unknown names get ``missing``. The catalog side is reduced to one row per
    name before the join, so the run side never fans out.
    """
    ids = (
        catalog.where(F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(F.min("job_id").alias("_job_id"))
    )
    out = df.join(ids, "job_name", "left")
    jid = F.col("_job_id") if missing is None else F.coalesce(F.col("_job_id"), F.lit(missing).cast("bigint"))
    cols = [c for c in df.columns if c != "job_id"]
    return out.select(jid.alias("job_id"), *cols)


def drop_unnamed_runs(df: DataFrame) -> DataFrame:
    """Drops listing rows without a job name, which removes header rows."""
    return df.where(F.col("job_name").isNotNull())


def conform_runs(df: DataFrame, origin: str) -> DataFrame:
    """Projects either feed's rows to the stored run columns, tagging their origin.

    Audit dates are left null here; the merge that stores the rows stamps them.
    """
    cols = [c for c in RUN_COLUMNS if c not in ("source_origin", "create_date", "update_date")]
    present = [F.col(c) if c in df.columns else F.lit(None).cast("string" if c != "job_id" else "bigint").alias(c)
               for c in cols]
    extra = [c for c in df.columns if c not in RUN_COLUMNS]
    return df.select(
        *present,
        F.lit(origin).alias("source_origin"),
        F.lit(None).cast("timestamp_ntz").alias("create_date"),
        F.lit(None).cast("timestamp_ntz").alias("update_date"),
        *extra,
    )


def repeated_jobs(runs: DataFrame) -> DataFrame:
    """Jobs with more than one run that has a start time."""
    return runs.groupBy("job_name").agg(F.count("start_time").alias("n")).where(F.col("n") > 1).select("job_name")


def runs_of_repeated_jobs(runs: DataFrame) -> DataFrame:
    """Runs of the jobs in ``repeated_jobs``; a semi join on the small job list."""
    return runs.join(repeated_jobs(runs), "job_name", "left_semi")
