"""Operational analytics over runs, the catalog and the error log.

Counts use map-side partial aggregation, so a job holding a large share of
all runs costs one small partial row per task. Anti joins against the run
history are reduced first: only the run keys that could match reach the
join, so the full history is never shuffled to answer a small question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.operators import stats
from jobwatch.operators.runs import ORDER_KEY, RUN_KEY, filter_failed, filter_recent_months
from jobwatch.plans.reports import REPORT_MONTHS

# Estimation settings of the single-pass summaries.
HLL_LG_K = 14  # HyperLogLog registers 2^14: relative standard error about 0.8%
PERCENTILE_ACCURACY = 1000  # rank error at most n / 1000
TOP_K_TRACKED = 100_000  # items kept by the frequent-items sketch
HEAVY_HITTER_SHARE = 0.0045  # keep jobs estimated above 0.45% of all failures


def _durations(runs: DataFrame) -> DataFrame:
    return runs.select("job_name", C.run_minutes("start_time", "end_time").alias("d")).where(F.col("d").isNotNull())


def monthly_failure_summary(runs: DataFrame, as_of: dt.date, months: int = REPORT_MONTHS) -> DataFrame:
    """Failed runs and failing jobs per month, category and cadence, each run once."""
    failed = filter_failed(filter_recent_months(runs, as_of, months))
    return (
        failed.select(
            C.start_period("start_time").alias("period"),
            C.execution_category().alias("execution_category"),
            C.folder_frequency("folder").alias("frecuency"),
            "job_name",
            C.run_minutes("start_time", "end_time").alias("_m"),
        )
        .groupBy("period", "execution_category", "frecuency")
        .agg(
            F.count("*").alias("failed_runs"),
            F.countDistinct("job_name").alias("failed_jobs"),
            F.sum("_m").cast("decimal(27,2)").alias("total_minutes"),
        )
    )


def team_failure_scorecard(report: DataFrame) -> DataFrame:
    """Monthly failure load per owning team, counted on runs, not report rows."""
    return report.groupBy("period", "scrum_team").agg(
        F.countDistinct("job_name", "order_date", "start_time").alias("failed_runs"),
        F.countDistinct("job_name").alias("failed_jobs"),
        F.countDistinct(F.when(F.col("is_blacklisted") == "Si", F.col("job_name"))).alias("blacklisted_jobs"),
        F.array_sort(F.collect_set("execution_type")).alias("execution_types"),
    )


def job_failure_rates(runs: DataFrame, as_of: dt.date, months: int = REPORT_MONTHS) -> DataFrame:
    """Finished runs, failures and failure share per job over the report horizon."""
    finished = filter_recent_months(runs, as_of, months).where(
        ~F.coalesce(C.is_unfinished("execution_status"), F.lit(False))
    )
    failed = F.coalesce(C.is_failed("execution_status"), F.lit(False)).cast("long")
    return (
        finished.groupBy("job_name")
        .agg(F.count("*").alias("runs"), F.sum(failed).alias("failed"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("runs").cast("double"))
    )


def job_runtime_stats(runs: DataFrame) -> DataFrame:
    """Count, extremes, mean and exact median and 95th percentile of durations per job."""
    d = _durations(runs)
    counts = d.groupBy("job_name", "d").agg(F.count("*").alias("_c"))
    per_job = counts.groupBy("job_name").agg(
        F.sum("_c").alias("n"),
        F.min("d").alias("min_minutes"),
        F.max("d").alias("max_minutes"),
        (F.sum((F.col("d") * F.col("_c")).cast("double")) / F.sum("_c")).alias("mean_minutes"),
    )
    pct = stats.exact_percentiles(d, ["job_name"], "d", {"p50": 50, "p95": 95}).drop("n")
    return per_job.join(pct, "job_name").select(
        "job_name", "n", "min_minutes", "max_minutes", "mean_minutes", "p50", "p95"
    )


def top_failing_jobs(runs: DataFrame, as_of: dt.date, k: int = 20, months: int = REPORT_MONTHS) -> DataFrame:
    failed = filter_failed(filter_recent_months(runs, as_of, months))
    counts = failed.groupBy("job_name").agg(F.count("*").alias("failed_runs"))
    return stats.top_k_with_ties(counts, "failed_runs", k).select("job_name", "failed_runs", "rank")


def rerun_orders(history: DataFrame) -> DataFrame:
    """Orders with two or more attempts, with first and last start and final status."""
    return (
        history.groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.max_by("execution_status", "start_time").alias("final_status"),
        )
        .where(F.col("attempts") >= 2)
    )


def daily_run_volume(runs: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.coalesce(C.is_failed("execution_status"), F.lit(False)), F.lit("failed"))
        .when(F.coalesce(C.is_succeeded("execution_status"), F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("other"))
    )
    return (
        runs.select(C.start_day("start_time").alias("day"), outcome.alias("outcome"), "job_name")
        .where(F.col("day").isNotNull())
        .groupBy("day", "outcome")
        .agg(F.count("*").alias("runs"), F.countDistinct("job_name").alias("jobs"))
    )


def job_medians(durations: DataFrame, min_runs: int = 5) -> DataFrame:
    """The median duration of each job with at least ``min_runs`` known durations, as ``job_median``."""
    medians = stats.exact_percentiles(durations, ["job_name"], "execution_time", {"job_median": 50})
    return medians.where(F.col("n") >= min_runs).select("job_name", "job_median")


def run_durations(runs: DataFrame) -> DataFrame:
    """The runs with a known duration, as ``execution_time`` in minutes."""
    return runs.select(*RUN_KEY, C.run_minutes("start_time", "end_time").alias("execution_time")).where(F.col("execution_time").isNotNull())


def long_running_runs(runs: DataFrame, factor: int = 3, min_runs: int = 5, floor_minutes: str = "1.00") -> DataFrame:
    """Runs longer than ``factor`` times their job's median duration and than a floor.

    The per-job medians form a table with one row per job, bounded by the
    catalog size, that joins back to the runs.
    """
    d = run_durations(runs)
    return d.join(job_medians(d, min_runs), "job_name").where(
        (F.col("execution_time") > F.col("job_median") * factor)
        & (F.col("execution_time") > F.lit(floor_minutes).cast("decimal(17,2)"))
    ).select(*RUN_KEY, "execution_time", "job_median")


def frequent_error_reasons(errors: DataFrame, k: int = 5) -> DataFrame:
    counts = errors.groupBy(C.blank_to_null("error_type").alias("error_type"), "error_reason").agg(
        F.count("*").alias("n")
    )
    return stats.top_k_per_group(counts, ["error_type"], "n", k)


def node_failure_load(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    failed = filter_failed(runs)
    nodes = catalog.select(F.col("job_id").alias("_jid"), "node_id")
    return (
        failed.join(nodes, failed["job_id"] == F.col("_jid"), "left")
        .groupBy("node_id", C.start_period("start_time").alias("period"))
        .agg(F.count("*").alias("failed_runs"), F.countDistinct("host").alias("hosts"))
    )


def approx_failing_jobs_per_month(runs: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Distinct failing jobs per month from mergeable HyperLogLog sketches."""
    return (
        filter_failed(runs)
        .groupBy(C.start_period("start_time").alias("period"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("job_name", lg_k)).alias("failed_jobs"))
    )


def approx_runtime_percentiles(runs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 95th percentile per job from a single-pass quantile summary."""
    pct = F.percentile_approx("d", [0.5, 0.95], accuracy)
    return (
        _durations(runs)
        .groupBy("job_name")
        .agg(F.count("*").alias("n"), pct.alias("_p"))
        .select(
            "job_name",
            "n",
            F.col("_p")[0].cast("decimal(17,2)").alias("p50"),
            F.col("_p")[1].cast("decimal(17,2)").alias("p95"),
        )
    )


def approx_top_failing_jobs(
    runs: DataFrame, share: float = HEAVY_HITTER_SHARE, tracked: int = TOP_K_TRACKED, k: int = 1000
) -> DataFrame:
    """Heavy hitters among failing jobs with a frequent-items sketch, one pass.

    The sketch's count error is far below 0.05% of all failures with the
    tracked size used here, so the share threshold separates the jobs above
    0.5% from those below 0.4%.
    """
    agg = filter_failed(runs).agg(
        F.count("*").alias("_total"),
        F.expr(f"approx_top_k(job_name, {k}, {tracked})").alias("_top"),
    )
    return (
        agg.select("_total", F.explode("_top").alias("_t"))
        .select(F.col("_t.item").alias("job_name"), F.col("_t.count").cast("bigint").alias("est_failed"), "_total")
        .where(F.col("est_failed") > F.col("_total") * F.lit(share))
        .select("job_name", "est_failed")
    )


def duplicate_job_names(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(F.count("*").alias("n_ids"), F.min("job_id").alias("min_job_id"), F.max("job_id").alias("max_job_id"))
        .where(F.col("n_ids") >= 2)
    )


def orphan_job_params(params: DataFrame, catalog: DataFrame) -> DataFrame:
    return params.join(catalog.select("job_id").distinct(), "job_id", "left_anti")


def unmatched_error_rows(errors: DataFrame, runs: DataFrame) -> DataFrame:
    """Error-log rows that no run matches on name, order id and order date (case ignored)."""
    keys = ["_k1", "_k2", "_k3"]
    keyed = errors.withColumns({"_k1": C.ci("job_name"), "_k2": C.ci("order_id"), "_k3": C.ci("order_date")})
    wanted = keyed.select(*keys).where(
        F.col("_k1").isNotNull() & F.col("_k2").isNotNull() & F.col("_k3").isNotNull()
    ).distinct()
    run_keys = runs.select(C.ci("job_name").alias("_k1"), C.ci("order_id").alias("_k2"), C.ci("order_date").alias("_k3"))
    # Only run keys that some error row names survive the semi join.
    matched = run_keys.join(wanted, keys, "left_semi").distinct()
    return keyed.join(matched, keys, "left_anti").drop(*keys)


def runs_of_unknown_jobs(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    names = catalog.select("job_name").where(F.col("job_name").isNotNull()).distinct()
    unknown = runs.join(names, "job_name", "left_anti")
    return unknown.groupBy("job_name").agg(
        F.count("*").alias("n_runs"),
        F.count(F.when(F.coalesce(C.is_failed("execution_status"), F.lit(False)), 1)).alias("n_failed"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def jobs_without_runs(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    ran = runs.select("job_name").distinct()
    return catalog.join(ran, "job_name", "left_anti").select("job_id", "job_name", "folder")


def folder_reservation_ties(latest: DataFrame) -> DataFrame:
    return (
        latest.groupBy(C.ci("folder").alias("_k"))
        .agg(
            F.min("folder").alias("folder"),
            F.count("*").alias("n_rows"),
            F.array_sort(F.collect_set("scrum_team")).alias("teams"),
        )
        .where(F.col("n_rows") >= 2)
        .select("folder", "n_rows", "teams")
    )


def feed_history_gaps(active: DataFrame, history: DataFrame, as_of: dt.date, lag_days: int = 2) -> DataFrame:
    """Started active attempts, two or more days old, that history still lacks."""
    last_day = (as_of - dt.timedelta(days=lag_days)).strftime("%Y%m%d")
    started = active.where(
        F.col("start_time").isNotNull()
        & (F.trim("start_time") != "")
        & (C.start_day_text("start_time") <= F.lit(last_day))
    )
    keys = [f"_k_{c}" for c in RUN_KEY]
    a = started.withColumns({f"_k_{c}": C.ci(c) for c in RUN_KEY})
    # A matching history row has the same start day, so later history is skipped.
    h = history.where(C.start_day_text("start_time") <= F.lit(last_day)).select(
        *[C.ci(c).alias(f"_k_{c}") for c in RUN_KEY]
    )
    return a.join(h, keys, "left_anti").select("job_name", "order_id", "order_date", "start_time", "execution_status")


def stale_blacklist_entries(blacklist: DataFrame, runs: DataFrame, as_of: dt.date) -> DataFrame:
    """Blacklisted names with no failed run this month, with their last failure day."""
    month = as_of.strftime("%Y%m")
    listed = (
        blacklist.where(F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(F.max("register_date").alias("register_date"))
        .withColumn("_k", C.ci("job_name"))
    )
    failed = filter_failed(runs).select(
        C.ci("job_name").alias("_k"), "start_time", C.start_day("start_time").alias("_day")
    )
    names = listed.select("_k").distinct()
    failed = failed.join(names, "_k", "left_semi")
    this_month = failed.where(F.col("start_time").startswith(month)).select("_k").distinct()
    last = failed.groupBy("_k").agg(F.max("_day").alias("last_failure_day"))
    return (
        listed.join(this_month, "_k", "left_anti")
        .join(last, "_k", "left")
        .select("job_name", "register_date", "last_failure_day")
    )


def unowned_failures(
    runs: DataFrame,
    inventory: DataFrame,
    temporary: DataFrame,
    latest_folders: DataFrame,
    as_of: dt.date,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Failed runs that no team owns (no scrum team from any lookup), per month
    and folder: the list to assign. Each run counts once, also when several
    orders of a job start in the same second."""

    def owned(lookup: DataFrame, *keys: str) -> DataFrame:
        named = lookup.where(F.col("scrum_team").isNotNull())
        return named.select(*[C.ci(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()

    name, folder = C.ci("job_name"), C.ci("folder")
    day = C.ci(C.start_day_text("start_time"))
    return (
        filter_failed(filter_recent_months(runs, as_of, months))
        .join(owned(inventory, "job_name"), name == F.col("_k0"), "left_anti")
        .join(owned(temporary, "job_name", "execution_date"), (name == F.col("_k0")) & (day == F.col("_k1")), "left_anti")
        .join(owned(latest_folders, "folder"), folder == F.col("_k0"), "left_anti")
        .groupBy(C.start_period("start_time").alias("period"), "folder")
        .agg(F.count("*").alias("failed_runs"), F.countDistinct("job_name").alias("failed_jobs"))
    )


def hourly_failure_profile(runs: DataFrame, as_of: dt.date, months: int = REPORT_MONTHS) -> DataFrame:
    """Finished runs, failures and failure share by start hour and weekday
    (1 = Sunday) over the report horizon, to place maintenance windows."""
    ts = C.packed_timestamp("start_time")
    failed = F.coalesce(C.is_failed("execution_status"), F.lit(False))
    finished = failed | F.coalesce(C.is_succeeded("execution_status"), F.lit(False))
    return (
        filter_recent_months(runs, as_of, months)
        .where(finished & ts.isNotNull())
        .groupBy(F.hour(ts).alias("hour"), F.dayofweek(ts).alias("weekday"))
        .agg(F.count("*").alias("runs"), F.sum(failed.cast("long")).alias("failed"))
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("runs").cast("double"))
    )


def error_log_coverage(runs: DataFrame, errors: DataFrame, as_of: dt.date, months: int = REPORT_MONTHS) -> DataFrame:
    """Per month, failed runs and how many of them the error log explains
    (a note on the same job, order id and order date, case ignored)."""
    keys = ["_k1", "_k2", "_k3"]
    noted = (
        errors.select(C.ci("job_name").alias("_k1"), C.ci("order_id").alias("_k2"), C.ci("order_date").alias("_k3"))
        .where(F.col("_k1").isNotNull() & F.col("_k2").isNotNull() & F.col("_k3").isNotNull())
        .distinct()
        .withColumn("_noted", F.lit(1))
    )
    failed = filter_failed(filter_recent_months(runs, as_of, months)).select(
        C.start_period("start_time").alias("period"),
        C.ci("job_name").alias("_k1"), C.ci("order_id").alias("_k2"), C.ci("order_date").alias("_k3"),
    )
    return (
        failed.join(noted, keys, "left")
        .groupBy("period")
        .agg(F.count("*").alias("failed_runs"), F.count("_noted").alias("noted_runs"))
        .withColumn("coverage", F.col("noted_runs").cast("double") / F.col("failed_runs").cast("double"))
    )
