"""The failure report and the datasets around it.

The report lists failed runs of the last calendar months with ownership,
workload class, cadence, duration, error notes and blacklist flag. Lookups
are left joins that keep every match, so one failed run may give several
report rows (see ``report_fanout_runs``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.functions import rules as R
from jobwatch.operators.runs import filter_failed, filter_recent_months

REPORT_MONTHS = 4

REPORT_COLUMNS = [
    "period", "execution_type", "job_name", "json_name", "folder", "execution_category",
    "application", "sub_application", "node_id", "order_date", "start_time", "end_time",
    "execution_time", "frecuency", "scrum_team", "scrum_master", "execution_status",
    "error_type", "error_reason", "is_blacklisted", "source_origin",
]


def run_categories(runs: DataFrame) -> DataFrame:
    """Month, workload category, cadence and duration of every run."""
    return runs.select(
        "job_name", "order_id", "order_date", "start_time",
        C.start_period("start_time").alias("period"),
        C.execution_category().alias("execution_category"),
        C.folder_frequency("folder").alias("frecuency"),
        C.run_minutes("start_time", "end_time").alias("execution_time"),
    )


def job_config_names(catalog: DataFrame, params: DataFrame) -> DataFrame:
    """Configuration name each job runs: from a launch variable, else from the
    transfer id in its command line, else null.

    Every catalog row pairs with each matching variable of its job; a job
    without one gives one row.
    """
    match = F.lit(False)
    for pattern, _ in R.CONFIG_VARIABLE_PATTERNS:
        match = match | F.col("param_value").ilike(pattern)
    variables = params.where((F.lower("param_type") == "variable") & match).select(
        F.col("job_id").alias("_vid"), F.col("param_value").alias("_value")
    )
    joined = catalog.select("job_id", "job_name", "cmd_line").join(
        variables, F.col("job_id") == F.col("_vid"), "left"
    )
    name = F.when(F.col("_vid").isNotNull(), C.config_name_from_param("_value")).otherwise(
        C.transfer_id_from_command("cmd_line")
    )
    return joined.select("job_id", "job_name", name.alias("json_name"))


def latest_folder_reservation(inventory: DataFrame) -> DataFrame:
    """Each folder's reservations on its latest valid date, every tie kept.

    Folders compare ignoring case; rows without a valid date never qualify.
    """
    w = Window.partitionBy(C.ci("folder"))
    dated = inventory.withColumn("_d", C.repair_date("reservation_date"))
    return (
        dated.withColumn("_max", F.max("_d").over(w))
        .where(F.col("_d") == F.col("_max"))
        .select("folder", "reservation_date", "scrum_team", "responsible")
    )


def _lookups(catalog, config_names, inventory, errors, blacklist, latest_folders, temporary):
    """The seven lookup tables, projected and keyed for the report joins."""
    return {
        "j": catalog.select(F.col("job_id").alias("_j_id"), F.col("node_id").alias("_j_node_id")),
        "jj": config_names.select(F.col("job_id").alias("_jj_id"), F.col("json_name").alias("_jj_json_name")),
        "ji": inventory.select(
            C.ci("job_name").alias("_ji_k"),
            F.col("job_type").alias("_ji_job_type"),
            F.col("scrum_team").alias("_ji_scrum_team"),
            F.col("responsible").alias("_ji_responsible"),
        ),
        "je": errors.select(
            C.ci("job_name").alias("_je_k1"),
            C.ci("order_id").alias("_je_k2"),
            C.ci("order_date").alias("_je_k3"),
            F.col("error_type").alias("_je_error_type"),
            F.col("error_reason").alias("_je_error_reason"),
        ),
        "jb": blacklist.select(C.ci("job_name").alias("_jb_k"), F.col("register_date").alias("_jb_register_date")),
        "fi": latest_folders.select(
            C.ci("folder").alias("_fi_k"),
            F.col("reservation_date").alias("_fi_reservation_date"),
            F.col("scrum_team").alias("_fi_scrum_team"),
            F.col("responsible").alias("_fi_responsible"),
        ),
        "jt": temporary.select(
            C.ci("job_name").alias("_jt_k1"),
            C.ci("execution_date").alias("_jt_k2"),
            F.col("json_name").alias("_jt_json_name"),
            F.col("scrum_team").alias("_jt_scrum_team"),
            F.col("scrum_master").alias("_jt_scrum_master"),
        ),
    }


def _lookup_conditions():
    """Join condition of each lookup against the run (columns prefixed _r_)."""
    return {
        "j": F.col("job_id") == F.col("_j_id"),
        "jj": F.col("job_id") == F.col("_jj_id"),
        "ji": F.col("_r_name") == F.col("_ji_k"),
        "je": (F.col("_r_name") == F.col("_je_k1"))
        & (F.col("_r_order_id") == F.col("_je_k2"))
        & (F.col("_r_order_date") == F.col("_je_k3")),
        "jb": F.col("_r_name") == F.col("_jb_k"),
        "fi": F.col("_r_folder") == F.col("_fi_k"),
        "jt": (F.col("_r_name") == F.col("_jt_k1")) & (F.col("_r_day") == F.col("_jt_k2")),
    }


def _keyed_runs(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {
            "_r_name": C.ci("job_name"),
            "_r_order_id": C.ci("order_id"),
            "_r_order_date": C.ci("order_date"),
            "_r_folder": C.ci("folder"),
            "_r_day": C.ci(C.start_day_text("start_time")),
        }
    )


def failed_report_runs(runs: DataFrame, as_of: dt.date, months: int = REPORT_MONTHS) -> DataFrame:
    """Failed runs of the report horizon."""
    return filter_failed(filter_recent_months(runs, as_of, months))


def failure_report(
    runs: DataFrame,
    catalog: DataFrame,
    config_names: DataFrame,
    inventory: DataFrame,
    errors: DataFrame,
    blacklist: DataFrame,
    latest_folders: DataFrame,
    temporary: DataFrame,
    as_of: dt.date,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Failed runs of the last ``months`` calendar months with their lookups.

    Lookup tables are small next to the runs; the planner broadcasts those
    under the broadcast threshold and adaptive execution switches a
    sort-merge join to a broadcast once the real sizes are known.
    """
    lk = _lookups(catalog, config_names, inventory, errors, blacklist, latest_folders, temporary)
    cond = _lookup_conditions()
    df = _keyed_runs(failed_report_runs(runs, as_of, months))
    # Lookups that rarely repeat a key first; configuration names and error
    # notes, which often match several rows, last.
    for name in ["j", "ji", "jb", "fi", "jt", "jj", "je"]:
        df = df.join(lk[name], cond[name], "left")
    return df.select(
        C.start_period("start_time").alias("period"),
        C.execution_type("_ji_job_type", F.col("_fi_reservation_date").isNotNull(), "_jt_json_name", "folder").alias(
            "execution_type"
        ),
        "job_name",
        F.coalesce("_jj_json_name", "_jt_json_name").alias("json_name"),
        "folder",
        C.execution_category().alias("execution_category"),
        "application",
        "sub_application",
        F.col("_j_node_id").alias("node_id"),
        "order_date",
        "start_time",
        "end_time",
        C.run_minutes("start_time", "end_time").alias("execution_time"),
        C.folder_frequency("folder").alias("frecuency"),
        F.coalesce("_ji_scrum_team", "_jt_scrum_team", "_fi_scrum_team").alias("scrum_team"),
        F.coalesce("_ji_responsible", "_jt_scrum_master", "_fi_responsible").alias("scrum_master"),
        "execution_status",
        C.blank_to_null("_je_error_type").alias("error_type"),
        F.col("_je_error_reason").alias("error_reason"),
        C.blacklist_flag("_jb_register_date").alias("is_blacklisted"),
        "source_origin",
    )


def report_fanout_runs(
    runs: DataFrame,
    catalog: DataFrame,
    config_names: DataFrame,
    inventory: DataFrame,
    errors: DataFrame,
    blacklist: DataFrame,
    latest_folders: DataFrame,
    temporary: DataFrame,
    as_of: dt.date,
    months: int = REPORT_MONTHS,
) -> DataFrame:
    """Failed runs that give more than one report row, and how many.

    Each lookup is reduced to a match count per key before it meets the runs,
    so the fan-out is computed as a product and never materialised.
    """
    lk = _lookups(catalog, config_names, inventory, errors, blacklist, latest_folders, temporary)
    keys = {
        "j": ["_j_id"], "jj": ["_jj_id"], "ji": ["_ji_k"], "je": ["_je_k1", "_je_k2", "_je_k3"],
        "jb": ["_jb_k"], "fi": ["_fi_k"], "jt": ["_jt_k1", "_jt_k2"],
    }
    cond = _lookup_conditions()
    df = _keyed_runs(failed_report_runs(runs, as_of, months))
    product = F.lit(1).cast("bigint")
    for name, k in keys.items():
        keyed = lk[name]
        for c in k:
            keyed = keyed.where(F.col(c).isNotNull())
        counts = (
            keyed.groupBy(*k)
            .agg(F.count("*").alias(f"_n_{name}"))
        )
        df = df.join(counts, cond[name], "left")
        product = product * F.greatest(F.coalesce(F.col(f"_n_{name}"), F.lit(0)), F.lit(1)).cast("bigint")
    return df.select(
        "job_name", "order_id", "order_date", "start_time", product.alias("report_rows")
    ).where(F.col("report_rows") > 1)


def adjacent_day_jobs(runs: DataFrame, as_of: dt.date, failures_only: bool = False) -> DataFrame:
    """Jobs that ran (or failed) on two adjacent days of the month of ``as_of``.

    start_time is the later day of the job's latest adjacent pair. Runs are
    reduced to distinct (job, day) before the window, so a job's window
    partition holds at most one row per day whatever its run count.
    """
    month = as_of.strftime("%Y%m")
    r = runs.where(F.col("start_time").startswith(month))
    if failures_only:
        r = filter_failed(r)
    days = r.select("job_name", C.start_day("start_time").alias("day")).where(F.col("day").isNotNull()).distinct()
    w = Window.partitionBy("job_name").orderBy("day")
    pairs = days.withColumn("_prev", F.lag("day").over(w)).where(F.datediff("day", "_prev") == 1)
    return pairs.groupBy("job_name").agg(F.max("day").alias("start_time"))


def blacklist_candidates(report: DataFrame, adjacent_days: DataFrame) -> DataFrame:
    """Distinct report rows of owned jobs that failed on the later day of
    their latest adjacent-day pair."""
    cands = adjacent_days.select(C.ci("job_name").alias("_c_k"), F.col("start_time").alias("_c_day"))
    owned = report.where(F.col("execution_type").isin(*R.BLACKLIST_ELIGIBLE_TYPES))
    cond = (C.ci(owned["job_name"]) == F.col("_c_k")) & (C.start_day(owned["start_time"]) == F.col("_c_day"))
    return owned.join(cands, cond, "left_semi").distinct()


def job_dependencies(catalog: DataFrame, params: DataFrame) -> DataFrame:
    """One-hop dependency edges from in-conditions.

    The predecessor is the in-condition's name before its first hyphen,
    matched to catalog names ignoring case; an unknown predecessor gives one
    edge with null father columns.
    """
    child = catalog.select(
        F.col("job_id").alias("child_job_id"),
        F.col("job_name").alias("child_job_name"),
        F.col("folder").alias("child_job_folder"),
    )
    inconditions = params.where(F.lower("param_type") == "incondition").select(
        F.col("job_id").alias("_pid"), C.ci(C.predecessor_name("param_name")).alias("_pred")
    )
    edges = inconditions.join(child, F.col("_pid") == F.col("child_job_id"), "inner")
    father = catalog.select(
        F.col("job_id").alias("father_job_id"),
        F.col("job_name").alias("father_job_name"),
        F.col("folder").alias("father_job_folder"),
        C.ci("job_name").alias("_fk"),
    )
    return edges.join(father, F.col("_pred") == F.col("_fk"), "left").select(
        "father_job_id", "father_job_name", "father_job_folder",
        "child_job_id", "child_job_name", "child_job_folder",
    )


def blacklist_aging(blacklist: DataFrame, catalog: DataFrame, inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """How long each listed job has been blacklisted, with project, cadence and category."""
    b = blacklist.select(C.ci("job_name").alias("_k"), "register_date")
    j = catalog.select(
        C.ci("job_name").alias("_k"),
        F.col("job_name").alias("_j_name"),
        F.col("folder").alias("_j_folder"),
        F.col("sub_application").alias("_j_sub"),
    )
    i = inventory.select(C.ci("job_name").alias("_k"), "uuaa", "project_name")
    df = b.join(j, "_k").join(i, "_k")
    return df.select(
        F.col("_j_name").alias("job_name"),
        "uuaa",
        F.col("_j_folder").alias("folder"),
        "register_date",
        C.folder_frequency("_j_folder", R.AGING_FREQUENCY_RULES, R.AGING_FREQUENCY_DEFAULT).alias("frecuency"),
        C.execution_category("_j_sub", "_j_folder", "_j_name").alias("execution_category"),
        "project_name",
        C.days_in_blacklist("register_date", as_of).alias("days_in_blacklist"),
    ).distinct()


def blacklist_feed_changes(parsed_pages: DataFrame, blacklist_rows: DataFrame) -> DataFrame:
    """Jobs each blacklist listing adds or removes compared with the previous one.

    Listings are ordered by fetch time, then page id; a listing with no rows
    is an empty set. The page order is a window over one row per listing
    page, a table that grows with the number of fetches, not with the rows.
    """
    pages = (
        parsed_pages.where((F.col("feed") == "blacklist") & F.col("has_table"))
        .select("page_id", "fetched_at")
        .distinct()
    )
    order = Window.orderBy("fetched_at", "page_id")
    pages = pages.withColumn("_prev", F.lag("page_id").over(order)).where(F.col("_prev").isNotNull())
    members = blacklist_rows.where(F.col("job_name").isNotNull()).select("page_id", "job_name").distinct()
    prev_members = members.select(F.col("page_id").alias("_prev"), "job_name")
    current = pages.join(members, "page_id")
    before = pages.join(prev_members, "_prev")
    added = current.join(prev_members, ["_prev", "job_name"], "left_anti").withColumn("change", F.lit("added"))
    removed = before.join(members, ["page_id", "job_name"], "left_anti").withColumn("change", F.lit("removed"))
    cols = ["page_id", "fetched_at", "job_name", "change"]
    return added.select(*cols).unionByName(removed.select(*cols))
