"""What happened when: load of hosts, incidents of jobs, missed days and the effect of the blacklist.

Runs are first summed up by job or host and second or day. So the windows over
time stay small, even for a job or host with a large part of all runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C

DAY_SECONDS = 86_400
DUE_AFTER_DAYS = (7, 14, 21, 28)
"""A job is due on a day when it ran so many days before, each time."""

EFFECT_DAYS = 30
"""The spans before and after a blacklist entry."""


def host_concurrency_peaks(runs: DataFrame) -> DataFrame:
    """For each host and day the most runs at one moment, the first such moment, and the minutes with any run.

    A run counts from its start up to, but not including, its end, and on
    every day it touches. Runs without a host or without a readable start
    before a readable end are left out.
    """
    times = runs.select("host", C.clock_seconds("start_time").alias("start"), C.clock_seconds("end_time").alias("end")).where("host is not null and end > start")
    days = times.select("host", "start", "end", F.explode(F.expr(f"sequence(start div {DAY_SECONDS}, (end - 1) div {DAY_SECONDS})")).alias("day"))
    begin, end = F.greatest(F.col("start") - F.col("day") * DAY_SECONDS, F.lit(0)), F.least(F.col("end") - F.col("day") * DAY_SECONDS, F.lit(DAY_SECONDS))
    changes = (
        days.select("host", "day", F.explode(F.array(F.struct(begin.alias("at"), F.lit(1).alias("by")), F.struct(end.alias("at"), F.lit(-1).alias("by")))).alias("c"))
        .groupBy("host", "day", F.col("c.at").alias("at"))
        .agg(F.sum("c.by").alias("by"))
    )
    by_time = Window.partitionBy("host", "day").orderBy("at")
    levels = changes.select(
        "host", "day", "at", F.sum("by").over(by_time).alias("active"), (F.coalesce(F.lead("at").over(by_time), F.lit(DAY_SECONDS)) - F.col("at")).alias("seconds")
    )
    peaks = levels.groupBy("host", "day").agg(F.min(F.struct((-F.col("active")).alias("fewer"), "at")).alias("peak"), F.sum(F.when(F.col("active") > 0, F.col("seconds"))).alias("busy"))
    return peaks.select(
        "host",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (-F.col("peak.fewer")).alias("peak_runs"),
        C.clock_time(F.col("day") * DAY_SECONDS + F.col("peak.at")).alias("peak_at"),
        F.round(F.col("busy").cast("decimal(20,0)") / 60, 2).cast("decimal(17,2)").alias("busy_minutes"),
    )


def failure_incidents(runs: DataFrame) -> DataFrame:
    """Each job's unbroken series of failed runs, with the success that ended it.

    Failures belong to one incident when the same success comes next. It is
    looked for on the failure's own day first and then among the first
    successes of later days.
    """
    failed, succeeded = (F.coalesce(is_so("execution_status"), F.lit(False)) for is_so in (C.is_failed, C.is_succeeded))
    moments = (
        runs.where(C.packed_timestamp("start_time").isNotNull() & (failed | succeeded))
        .groupBy("job_name", "start_time")
        .agg(F.count_if(failed).alias("failed"), F.max(F.when(succeeded, F.col("start_time"))).alias("success"))
        .withColumn("day", C.start_day_text("start_time"))
    )
    # From the latest moment backwards each row adds one value; a frame up to the end would be gone through again for every row.
    later_today = Window.partitionBy("job_name", "day").orderBy(F.desc("start_time")).rowsBetween(Window.unboundedPreceding, 0)
    today = moments.withColumn("next_today", F.min("success").over(later_today)).where("failed > 0")
    later_days = Window.partitionBy("job_name").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("job_name", "day").agg(F.min("success").alias("first")).select("job_name", "day", F.min("first").over(later_days).alias("next_day"))
    incidents = (
        today.join(days, ["job_name", "day"])
        .groupBy("job_name", F.coalesce("next_today", "next_day").alias("recovered_at"))
        .agg(F.min("start_time").alias("first_failure"), F.max("start_time").alias("last_failure"), F.sum("failed").alias("failed_runs"))
    )
    return incidents.select(
        "job_name", "first_failure", "last_failure", "failed_runs", "recovered_at", C.run_minutes("first_failure", "recovered_at").alias("minutes_to_recover")
    )


def missed_scheduled_runs(runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Days of the month of ``as_of``, up to it, on which a job that ran on the same weekday four weeks in a row did not run."""
    days = runs.select("job_name", C.start_day("start_time").alias("day")).where("day is not null").distinct()
    due = (
        days.select("job_name", F.explode(F.array(*[F.date_add("day", n) for n in DUE_AFTER_DAYS])).alias("day"))
        .where(F.col("day").between(F.lit(as_of.replace(day=1)), F.lit(as_of)))
        .groupBy("job_name", "day")
        .count()
        .where(F.col("count") == len(DUE_AFTER_DAYS))
        .select("job_name", "day", F.lit(None).cast("date").alias("ran"))
    )
    missed = due.join(days, ["job_name", "day"], "left_anti")
    earlier, later = (Window.partitionBy("job_name").orderBy(day).rowsBetween(Window.unboundedPreceding, -1) for day in (F.asc("day"), F.desc("day")))
    return (
        days.withColumn("ran", F.col("day"))
        .unionByName(missed)
        .select(
            "job_name",
            "day",
            "ran",
            F.max("ran").over(earlier).alias("last_run_day"),
            F.min("ran").over(later).alias("next_run_day"),
        )
        .where("ran is null")
        .drop("ran")
    )


def blacklist_listings(log: DataFrame) -> DataFrame:
    """``(job_name, added_on, removed_on)`` for each time a job was on the blacklist; ``removed_on`` is null while it still is."""
    day = F.when(F.col("change_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date("change_date", "yyyy-MM-dd"))
    changes = log.where(F.col("change").isin("added", "removed")).select("job_name", "change", day.alias("day")).where("day is not null").distinct()
    by_day = Window.partitionBy("job_name").orderBy("day", "change")
    later = Window.partitionBy("job_name").orderBy(F.desc("day"), F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        changes.withColumn("before", F.lag("change").over(by_day))
        .withColumn("removed_on", F.min(F.when(F.col("change") == "removed", F.col("day"))).over(later))
        .where("change = 'added' and (before is null or before = 'removed')")
        .select("job_name", F.col("day").alias("added_on"), "removed_on")
    )


def blacklist_effect(archive: DataFrame, log: DataFrame) -> DataFrame:
    """Runs and failures of each blacklisted job in the 30 days before its listing, during it, and in the 30 days from its end."""
    listings = blacklist_listings(log)
    counts = (
        archive.withColumn("day", C.start_day("start_time"))
        .where("day is not null")
        .groupBy("job_name", "day")
        .agg(F.count("*").alias("runs"), F.count_if(F.coalesce(C.is_failed("execution_status"), F.lit(False))).alias("failed"))
    )
    day, added, removed = F.col("day"), F.col("added_on"), F.col("removed_on")
    spans = {
        "before": (day >= F.date_sub(added, EFFECT_DAYS)) & (day < added),
        "during": (day >= added) & (removed.isNull() | (day < removed)),
        "after": (day >= removed) & (day < F.date_add(removed, EFFECT_DAYS)),
    }
    sums = [F.coalesce(F.sum(F.when(inside, F.col(c))), F.lit(0)).alias(f"{c}_{span}") for span, inside in spans.items() for c in ("runs", "failed")]
    effect = listings.join(counts, "job_name", "left").groupBy("job_name", "added_on", "removed_on").agg(*sums)
    ended = [F.when(removed.isNotNull(), F.col(c)).alias(c) for c in ("runs_after", "failed_after")]
    return effect.select("job_name", "added_on", "removed_on", "runs_before", "failed_before", "runs_during", "failed_during", *ended)
