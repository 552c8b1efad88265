"""One entry point per dataset: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the stored tables and landed files as Parquet folders
named after each table (``run_history.parquet``, ``feed_pages.parquet``...).
Jobs that must persist their results write them under a fresh folder in the
shared folder (see ``jobwatch.session``) and return the written table read
back; the inputs are never overwritten, so a stopped run is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.clock import run_clock
from jobwatch.functions import columns as C
from jobwatch.operators import merges
from jobwatch.operators import runs as ops
from jobwatch.operators.partitioned import spread_by_month
from jobwatch.plans import analytics, chains, dependencies, models, monitoring, replay, reports, risk, timelines
from jobwatch.plans import catalog as catalog_sync
from jobwatch.session import new_run_dir
from jobwatch.sources import definitions, feeds
from jobwatch.sources.published import PublishedTables
from jobwatch.sources.tables import TableStore, read_table, table_path
from jobwatch.streaming import feeds as streams


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


def _unified(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Unified runs; ``where`` is a start_time predicate applied to both feeds."""
    h = _t(spark, data_dir, "run_history")
    a = _t(spark, data_dir, "active_runs")
    if where is not None:
        h, a = h.where(where), a.where(where)
    return ops.unify_runs(h, a)


def _report_window(spark, data_dir, months: int = reports.REPORT_MONTHS):
    clock = run_clock(spark, data_dir)
    return clock, C.in_periods(F.col("start_time"), C.recent_periods(clock.as_of, months))


def _month_filter(clock):
    return F.col("start_time").startswith(clock.as_of.strftime("%Y%m"))


# ---------------------------------------------------------------- runs


def unify_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run table from both feeds, written as the unified run table."""
    return _store(spark, "unify_runs").write(_unified(spark, data_dir), "job_execution")


def run_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unified run with its month, workload category, folder cadence and duration in minutes."""
    return reports.run_categories(_unified(spark, data_dir))


def runs_in_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history runs started yesterday or today."""
    clock = run_clock(spark, data_dir)
    return ops.filter_start_range(
        _t(spark, data_dir, "run_history"), clock.yesterday.strftime("%Y%m%d"), clock.as_of.strftime("%Y%m%d")
    )


# ---------------------------------------------------------------- report


def job_config_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configuration each job runs: from a launch variable, else the transfer id of its command line."""
    return reports.job_config_names(_t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "job_params"))


def latest_folder_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each folder's owners: its reservations on the latest valid date, ties kept."""
    return reports.latest_folder_reservation(_t(spark, data_dir, "folder_inventory"))


def _report_inputs(spark, data_dir, store: TableStore | None, runs=None, blacklist=None):
    clock, window = _report_window(spark, data_dir)
    catalog = _t(spark, data_dir, "job_catalog")
    names = reports.job_config_names(catalog, _t(spark, data_dir, "job_params"))
    latest = reports.latest_folder_reservation(_t(spark, data_dir, "folder_inventory"))
    if store is not None:
        names = store.write(names, "job_config_names")
        latest = store.write(latest, "latest_folder_reservation")
    return dict(
        runs=runs if runs is not None else _unified(spark, data_dir, window),
        catalog=catalog,
        config_names=names,
        inventory=_t(spark, data_dir, "job_inventory"),
        errors=_t(spark, data_dir, "job_error"),
        blacklist=blacklist if blacklist is not None else _t(spark, data_dir, "job_blacklist"),
        latest_folders=latest,
        temporary=_t(spark, data_dir, "job_temporary"),
        as_of=clock.as_of,
    )


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs of the last four calendar months with ownership, class,
    cadence, duration, error notes and blacklist flag. Writes the report,
    the configuration names and the latest folder reservations."""
    store = _store(spark, "failure_report")
    report = reports.failure_report(**_report_inputs(spark, data_dir, store))
    return store.write(report, "job_execution_report")


def report_fanout_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed report runs that yield several report rows, and how many, so row counts are not read as failures."""
    return reports.report_fanout_runs(**_report_inputs(spark, data_dir, None))


def consecutive_day_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that ran on two adjacent days this month, with the later day of the latest pair; written as a table."""
    clock = run_clock(spark, data_dir)
    days = reports.adjacent_day_jobs(_unified(spark, data_dir, _month_filter(clock)), clock.as_of)
    return _store(spark, "consecutive_day_jobs").write(days, "blacklist_candidates")


def consecutive_failure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that failed on two adjacent days this month, with the later day of the latest pair."""
    clock = run_clock(spark, data_dir)
    return reports.adjacent_day_jobs(_unified(spark, data_dir, _month_filter(clock)), clock.as_of, failures_only=True)


def blacklist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct report rows of owned jobs that failed on the later day of their
    latest adjacent-day pair this month. Writes the candidates table."""
    inputs = _report_inputs(spark, data_dir, None)
    report = reports.failure_report(**inputs)
    # The report's runs cover the current month too; sharing them lets the
    # planner reuse one scan and exchange for both branches.
    days = reports.adjacent_day_jobs(inputs["runs"], inputs["as_of"])
    return _store(spark, "blacklist_candidates").write(
        reports.blacklist_candidates(report, days), "job_blacklist_candidates"
    )


def job_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hop dependency edges from in-conditions, with id, name and folder at both ends."""
    return reports.job_dependencies(_t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "job_params"))


def blacklist_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each blacklisted job has been listed, with its project, folder cadence and workload category."""
    clock = run_clock(spark, data_dir)
    return reports.blacklist_aging(
        _t(spark, data_dir, "job_blacklist"),
        _t(spark, data_dir, "job_catalog"),
        _t(spark, data_dir, "blacklist_inventory"),
        clock.as_of,
    )


# ---------------------------------------------------------------- analytics


def monthly_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs, failing jobs and minutes per month, category and cadence, each run counted once."""
    clock, window = _report_window(spark, data_dir)
    return analytics.monthly_failure_summary(_unified(spark, data_dir, window), clock.as_of)


def team_failure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly failure load of each owning team, with its blacklisted failing jobs."""
    return analytics.team_failure_scorecard(reports.failure_report(**_report_inputs(spark, data_dir, None)))


def job_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs, failures and failure share per job over the report horizon."""
    clock, window = _report_window(spark, data_dir)
    return analytics.job_failure_rates(_unified(spark, data_dir, window), clock.as_of)


def job_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration profile per job: count, extremes, mean and exact median and 95th percentile."""
    return analytics.job_runtime_stats(_unified(spark, data_dir))


def top_failing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The jobs with the most failed runs over the report horizon, ranked, ties at the cut kept."""
    clock, window = _report_window(spark, data_dir)
    return analytics.top_failing_jobs(_unified(spark, data_dir, window), clock.as_of)


def rerun_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that needed more than one attempt, with first and last start and the final status."""
    return analytics.rerun_orders(_t(spark, data_dir, "run_history"))


def daily_run_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and distinct jobs per start day and outcome class: the scheduler's load curve."""
    return analytics.daily_run_volume(_unified(spark, data_dir))


def long_running_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that took more than three times their job's median duration and over a minute."""
    return analytics.long_running_runs(_unified(spark, data_dir))


def frequent_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent error reasons within each error type of the error log."""
    return analytics.frequent_error_reasons(_t(spark, data_dir, "job_error"))


def node_failure_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs and distinct hosts per execution node group and month, to find hot spots."""
    return analytics.node_failure_load(_unified(spark, data_dir), _t(spark, data_dir, "job_catalog"))


def approx_failing_jobs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct failing jobs per month from mergeable HyperLogLog sketches, one pass."""
    return analytics.approx_failing_jobs_per_month(_unified(spark, data_dir))


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile duration per job from a single-pass quantile summary."""
    return analytics.approx_runtime_percentiles(_unified(spark, data_dir))


def approx_top_failing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters among failing jobs over all history from a frequent-items sketch."""
    return analytics.approx_top_failing_jobs(_unified(spark, data_dir))


def duplicate_job_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job names held by more than one stored id, the source of duplicated report rows."""
    return analytics.duplicate_job_names(_t(spark, data_dir, "job_catalog"))


def orphan_job_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored parameters whose job id is no longer in the job table."""
    return analytics.orphan_job_params(_t(spark, data_dir, "job_params"), _t(spark, data_dir, "job_catalog"))


def unmatched_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-log rows that no stored run matches, so their notes never reach the report."""
    return analytics.unmatched_error_rows(_t(spark, data_dir, "job_error"), _unified(spark, data_dir))


def runs_of_unknown_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of names missing from the job table, summarised per name."""
    return analytics.runs_of_unknown_jobs(_unified(spark, data_dir), _t(spark, data_dir, "job_catalog"))


def jobs_without_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defined jobs with no run in either feed, candidates for clean-up."""
    return analytics.jobs_without_runs(_t(spark, data_dir, "job_catalog"), _unified(spark, data_dir))


def folder_reservation_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders whose latest reservation date is shared by several rows, making ownership ambiguous."""
    return analytics.folder_reservation_ties(
        reports.latest_folder_reservation(_t(spark, data_dir, "folder_inventory"))
    )


def feed_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Started active-feed attempts, two or more days old, that the history feed still lacks."""
    clock = run_clock(spark, data_dir)
    return analytics.feed_history_gaps(
        _t(spark, data_dir, "active_runs"), _t(spark, data_dir, "run_history"), clock.as_of
    )


def stale_blacklist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklisted jobs with no failure this month, candidates for removal, with their last failure day."""
    clock = run_clock(spark, data_dir)
    return analytics.stale_blacklist_entries(_t(spark, data_dir, "job_blacklist"), _unified(spark, data_dir), clock.as_of)


def compact_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history rewritten as a month-partitioned table."""
    history = _t(spark, data_dir, "run_history").withColumn("period", C.start_period("start_time"))
    return _store(spark, "compact_run_history").write(
        spread_by_month(history), "run_history", partition_by=["period"]
    )


# ---------------------------------------------------------------- landed documents


def _definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return definitions.parse_definitions(definitions.scan_definition_files(_t(spark, data_dir, "definition_files")))


def _pages(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    return feeds.parse_pages(_t(spark, data_dir, "feed_pages"), feed)


def scan_definition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed export files the definition sync reads: names ending in xml, at any depth."""
    return definitions.scan_definition_files(_t(spark, data_dir, "definition_files"))


def extract_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per JOB element of the usable export files; absent attributes carry forward within a file."""
    return definitions.extract_jobs(_definitions(spark, data_dir))


def extract_jobs_no_inherit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job rows like extract_jobs, with absent attributes as 'Undefined' instead of carried forward."""
    return definitions.extract_jobs(_definitions(spark, data_dir), inherit=False)


def extract_job_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variables, in-conditions and out-conditions of each job as name-value rows."""
    return definitions.extract_job_params(_definitions(spark, data_dir))


def definition_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files that cannot be used, with the reason, so a broken export never deletes jobs."""
    return definitions.definition_rejects(_definitions(spark, data_dir))


def extract_feed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of cell texts from each landed page's listing table, the first step of every feed reader."""
    return feeds.extract_feed_tables(_pages(spark, data_dir))


def read_active_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-feed listing rows with named columns and a four-digit-year order date."""
    return feeds.read_active_feed(feeds.extract_feed_tables(_pages(spark, data_dir, "active")))


def read_history_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """History listings of yesterday and today, every application."""
    clock = run_clock(spark, data_dir)
    return feeds.read_history_feed(
        feeds.extract_feed_tables(_pages(spark, data_dir, "history")), "", clock.yesterday, clock.as_of
    )


def read_blacklist_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist listing rows of every landed blacklist page."""
    return feeds.read_blacklist_feed(feeds.extract_feed_tables(_pages(spark, data_dir, "blacklist")))


def feed_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without a listing and listing rows wider than their feed allows."""
    return feeds.feed_page_rejects(_pages(spark, data_dir))


def blacklist_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs each blacklist listing adds or removes compared with the previous listing."""
    parsed = _pages(spark, data_dir, "blacklist")
    return reports.blacklist_feed_changes(parsed, feeds.read_blacklist_feed(feeds.extract_feed_tables(parsed)))


# ---------------------------------------------------------------- definition sync


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return definitions.snapshot_jobs(definitions.extract_jobs(_definitions(spark, data_dir)))


def changed_job_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot jobs that no stored row equals on all eight attributes, flagged when new."""
    return catalog_sync.changed_job_definitions(_snapshot(spark, data_dir), _t(spark, data_dir, "job_catalog"))


def changed_job_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot parameters whose value or key is not stored, flagged when the key is new."""
    snap, _ = catalog_sync.snapshot_params(_definitions(spark, data_dir), _t(spark, data_dir, "job_catalog"))
    return catalog_sync.changed_job_params(snap, _t(spark, data_dir, "job_params"))


def assign_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh ids for job names of the exports that the catalog does not hold."""
    names = definitions.extract_jobs(_definitions(spark, data_dir))
    return catalog_sync.new_job_ids(names, _t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "run_history"))


def _sync_catalog(spark: SparkSession, data_dir: str, store: TableStore):
    clock = run_clock(spark, data_dir)
    parsed = store.write(_definitions(spark, data_dir), "_parsed_definitions")
    # Written first: without a usable file the sync stops, and the rejects say why.
    store.write(definitions.definition_rejects(parsed), "definition_rejects")
    result = catalog_sync.sync_job_catalog(
        parsed, _t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "run_history"), clock.now
    )
    catalog = store.write(result.catalog, "job")
    return clock, parsed, result, catalog


def sync_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next job table from the export snapshot; also writes the rejected files
    and the parameter table without the parameters of dropped jobs."""
    store = _store(spark, "sync_job_catalog")
    _, _, result, catalog = _sync_catalog(spark, data_dir, store)
    store.write(catalog_sync.prune_params_of_removed(_t(spark, data_dir, "job_params"), result.removed_ids), "job_params")
    return catalog


def _sync_params(spark, data_dir, store, clock, parsed, result, catalog) -> DataFrame:
    snap, unknown = catalog_sync.snapshot_params(parsed, catalog)
    store.write(unknown, "job_params_unknown_jobs")
    params = catalog_sync.sync_job_params(snap, _t(spark, data_dir, "job_params"), clock.now, result.pruned)
    return store.write(params, "job_params")


def sync_job_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next parameter table from the export snapshot, against the synced job table."""
    store = _store(spark, "sync_job_params")
    clock, parsed, result, catalog = _sync_catalog(spark, data_dir, store)
    return _sync_params(spark, data_dir, store, clock, parsed, result, catalog)


def refresh_job_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Definition refresh: sync the job table, then the parameters; returns the job table."""
    store = _store(spark, "refresh_job_definitions")
    clock, parsed, result, catalog = _sync_catalog(spark, data_dir, store)
    _sync_params(spark, data_dir, store, clock, parsed, result, catalog)
    return catalog


# ---------------------------------------------------------------- run ingestion


def _listing(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, feed: str | None = None
) -> tuple[DataFrame, DataFrame]:
    parsed = _pages(spark, data_dir, feed)
    if store is not None:
        parsed = store.write(parsed, "_parsed_pages")
        store.write(feeds.feed_page_rejects(parsed), "feed_page_rejects")
    return parsed, feeds.extract_feed_tables(parsed)


def new_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active-feed attempts not yet stored, after keeping the last listing per order."""
    _, rows = _listing(spark, data_dir, feed="active")
    fresh = monitoring.new_active_runs(feeds.read_active_feed(rows), _t(spark, data_dir, "active_runs"))
    return fresh.select(
        "job_name", "order_id", "order_date", "start_time", "end_time", "folder", "application",
        "sub_application", "host", "run_as", "execution_status",
    )


def ingest_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next stored active-run table from the landed active pages; a new attempt replaces its order's row."""
    clock = run_clock(spark, data_dir)
    store = _store(spark, "ingest_active_runs")
    _, rows = _listing(spark, data_dir, store, "active")
    nxt = monitoring.ingest_active_runs(
        feeds.read_active_feed(rows), _t(spark, data_dir, "active_runs"), _t(spark, data_dir, "job_catalog"), clock.now
    )
    return store.write(nxt, "active_runs")


def ingest_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next stored run history from the landed history pages; the latest listing of an attempt wins."""
    clock = run_clock(spark, data_dir)
    store = _store(spark, "ingest_history_runs")
    _, rows = _listing(spark, data_dir, store, "history")
    nxt = monitoring.ingest_history_runs(
        feeds.read_history_feed(rows), _t(spark, data_dir, "run_history"), _t(spark, data_dir, "job_catalog"), clock.now
    )
    return store.write(nxt.withColumn("period", C.start_period("start_time")), "run_history", ["period"]).drop("period")


def ingest_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next stored blacklist: the latest landed blacklist listing with job ids attached by name."""
    store = _store(spark, "ingest_blacklist")
    parsed, rows = _listing(spark, data_dir, store, "blacklist")
    nxt = monitoring.latest_blacklist(parsed, feeds.read_blacklist_feed(rows), _t(spark, data_dir, "job_catalog"))
    return store.write(nxt, "job_blacklist")


def refresh_run_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily monitoring run: ingest the three feeds, unify runs, rebuild the
    failure report and select blacklist candidates; returns the candidates."""
    clock = run_clock(spark, data_dir)
    store = _store(spark, "refresh_run_monitoring")
    parsed, rows = _listing(spark, data_dir, store)
    catalog = _t(spark, data_dir, "job_catalog")
    blacklist = store.write(
        monitoring.latest_blacklist(parsed, feeds.read_blacklist_feed(rows), catalog), "job_blacklist"
    )
    active = store.write(
        monitoring.ingest_active_runs(feeds.read_active_feed(rows), _t(spark, data_dir, "active_runs"), catalog, clock.now),
        "active_runs",
    )
    history = store.write(
        monitoring.ingest_history_runs(
            feeds.read_history_feed(rows), _t(spark, data_dir, "run_history"), catalog, clock.now
        ).withColumn("period", C.start_period("start_time")),
        "run_history",
        ["period"],
    ).drop("period")
    unified = store.write(ops.unify_runs(history, active), "job_execution")
    inputs = _report_inputs(spark, data_dir, store, runs=unified, blacklist=blacklist)
    report = store.write(reports.failure_report(**inputs), "job_execution_report")
    month = unified.where(_month_filter(clock))
    days = store.write(reports.adjacent_day_jobs(month, clock.as_of), "blacklist_candidates")
    return store.write(reports.blacklist_candidates(report, days), "job_blacklist_candidates")


def replay_monitoring_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily monitoring run once for each landed fetch day, each from the
    tables that the day before published; returns the jobs proposed for the
    blacklist day by day. Started again after a stop, it goes on at the first
    unfinished day."""
    pages = _t(spark, data_dir, "feed_pages")
    landed = pages.agg(F.count("*"), F.min("fetched_at"), F.max("fetched_at"), F.bit_xor(F.xxhash64("page_id", "fetched_at"))).first()
    tables = PublishedTables(spark, streams.state_dir(spark, "replay_monitoring_days", data_dir, *map(str, landed)))
    catalog = _t(spark, data_dir, "job_catalog")
    lookups = replay.Lookups(
        catalog=catalog,
        config_names=reports.job_config_names(catalog, _t(spark, data_dir, "job_params")),
        inventory=_t(spark, data_dir, "job_inventory"),
        errors=_t(spark, data_dir, "job_error"),
        latest_folders=reports.latest_folder_reservation(_t(spark, data_dir, "folder_inventory")),
        temporary=_t(spark, data_dir, "job_temporary"),
    )
    if tables.current() is None:
        stored = [_t(spark, data_dir, name) for name in ("run_history", "active_runs", "job_blacklist")]
        replay.start_from(tables, *stored, landed[1] and landed[1].date())
    return replay.run_days(tables, pages, lookups)


# ---------------------------------------------------------------- table merges


def reload_job_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the error log with the incoming rows, repeats included."""
    clock = run_clock(spark, data_dir)
    batch = _t(spark, data_dir, "job_error").drop("create_date", "update_date")
    return _store(spark, "reload_job_errors").write(merges.reload(batch, clock.now), "job_error")


# ---------------------------------------------------------------- dependency graph


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    deps = reports.job_dependencies(_t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "job_params"))
    return dependencies.dependency_edges(deps)


def _closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return dependencies.dependency_closure(_edges(spark, data_dir))


def _direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closure's pairs of distance 1: the edges alone."""
    edges = _edges(spark, data_dir).select(F.col("src").alias("ancestor"), F.col("dst").alias("descendant"))
    return edges.distinct().withColumn("distance", F.lit(1))


def dependency_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upstream-downstream pair of the dependency graph with its shortest distance."""
    return _closure(spark, data_dir)


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's level: how many waves of predecessors must finish before it can start."""
    return dependencies.dependency_levels(_edges(spark, data_dir))


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that wait on each other in a cycle, grouped, which the scheduler can never release."""
    return dependencies.dependency_cycles(_edges(spark, data_dir))


def connected_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All defined jobs partitioned into groups linked by dependencies in either direction."""
    return dependencies.connected_job_groups(_t(spark, data_dir, "job_catalog"), _direct(spark, data_dir))


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job failing on a day this month, how many jobs wait on it directly or indirectly."""
    clock = run_clock(spark, data_dir)
    return dependencies.failure_blast_radius(
        _unified(spark, data_dir, _month_filter(clock)), _edges(spark, data_dir), clock.as_of
    )


def job_impact_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs ranked by how much of the schedule depends on them (PageRank over reversed dependencies)."""
    return dependencies.job_impact_rank(_direct(spark, data_dir))


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Lets SQL queries of the session read ``job_dependencies`` and ``blacklist_aging`` by name."""
    job_dependencies(spark, data_dir).createOrReplaceTempView("job_dependencies")
    blacklist_aging(spark, data_dir).createOrReplaceTempView("blacklist_aging")


def jobs_waiting_on_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs that wait on blacklisted ones, for how long those have been listed,
    and in which projects; asked in SQL of the two registered views."""
    register_views(spark, data_dir)
    return spark.sql(dependencies.WAITING_ON_BLACKLISTED)


# ---------------------------------------------------------------- runs along the dependencies


def batch_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chain of runs that decided when each application's daily batch ended."""
    return chains.batch_critical_path(_unified(spark, data_dir), _edges(spark, data_dir))


def failure_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed jobs with the upstream failures that began their chain, by order date."""
    return chains.failure_root_causes(_unified(spark, data_dir), _edges(spark, data_dir))


def rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed jobs and their dependents by order date, in the waves to run them again."""
    return chains.rerun_plan(_unified(spark, data_dir), _edges(spark, data_dir))


def premature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that started before a job they must wait for had succeeded."""
    conditions = chains.day_conditions(_t(spark, data_dir, "job_catalog"), _t(spark, data_dir, "job_params"))
    return chains.premature_runs(_unified(spark, data_dir), conditions)


# ---------------------------------------------------------------- timelines


def host_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most runs each host carried at one moment of each day, and how long it was busy."""
    return timelines.host_concurrency_peaks(_unified(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's series of failed runs up to the next success, with the time to recover."""
    return timelines.failure_incidents(_unified(spark, data_dir))


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of this month on which a job that runs every week on that weekday did not run."""
    return timelines.missed_scheduled_runs(_unified(spark, data_dir), run_clock(spark, data_dir).as_of)


def blacklist_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and failures of blacklisted jobs before, during and after each listing."""
    return timelines.blacklist_effect(_t(spark, data_dir, "run_archive"), _t(spark, data_dir, "blacklist_log"))


# ---------------------------------------------------------------- streams


def _landing(data_dir: str) -> str:
    return table_path(data_dir, "feed_pages")


def stream_history_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History pages applied as they land to a month-partitioned run table;
    the final table equals one batch ingest."""
    clock = run_clock(spark, data_dir)
    root = streams.state_dir(spark, "stream_history_runs", _landing(data_dir), data_dir)
    return streams.run_history_stream(
        spark,
        _landing(data_dir),
        root,
        _t(spark, data_dir, "run_history"),
        _t(spark, data_dir, "job_catalog"),
        clock.now,
    )


def stream_active_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active pages applied one page at a time as they land."""
    clock = run_clock(spark, data_dir)
    root = streams.state_dir(spark, "stream_active_runs", _landing(data_dir), data_dir)
    tables = streams.run_table_stream(
        spark,
        _landing(data_dir),
        root,
        {"active_runs": _t(spark, data_dir, "active_runs").select(*ops.RUN_COLUMNS)},
        streams.active_pages_applier(_t(spark, data_dir, "job_catalog"), clock.now),
    )
    return tables.latest("active_runs")


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per failed run as soon as either feed lists it as failed."""
    root = streams.state_dir(spark, "stream_failure_alerts", _landing(data_dir))
    return streams.run_alert_stream(spark, _landing(data_dir), root)


def stream_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per run that is still executing far longer than its job usually takes."""
    root = streams.state_dir(spark, "stream_stuck_runs", _landing(data_dir), data_dir)
    medians = analytics.job_medians(analytics.run_durations(_unified(spark, data_dir)))
    return streams.run_stuck_stream(spark, _landing(data_dir), root, medians)


def stream_failure_report(spark: SparkSession, data_dir: str, landing: str | None = None, max_files: int | None = None) -> DataFrame:
    """The failure report kept current as pages land. Run history is kept by
    month, and each micro-batch rewrites the months it touches; the report is
    rebuilt from its own months."""
    clock = run_clock(spark, data_dir)
    catalog = _t(spark, data_dir, "job_catalog")
    landing = landing or _landing(data_dir)
    root = streams.state_dir(spark, "stream_failure_report", landing, data_dir)
    history = streams.history_table(spark, f"{root}/history", _t(spark, data_dir, "run_history"))
    months = C.recent_periods(clock.as_of, reports.REPORT_MONTHS)

    def derive(written):
        recent = history.read(months).select(*ops.RUN_COLUMNS)
        unified = ops.unify_runs(recent, written["active_runs"].where(C.in_periods("start_time", months)))
        return {"job_execution_report": reports.failure_report(**_report_inputs(spark, data_dir, None, runs=unified))}

    base = {"active_runs": _t(spark, data_dir, "active_runs").select(*ops.RUN_COLUMNS)}
    tables = streams.run_table_stream(
        spark,
        landing,
        root,
        base,
        streams.active_pages_applier(catalog, clock.now),
        max_files,
        derive,
        first=lambda parsed, batch_id: streams.apply_history_pages(history, parsed, catalog, clock.now, batch_id),
    )
    try:
        return tables.latest("job_execution_report")
    except LookupError:
        return derive(base)["job_execution_report"]


# ---------------------------------------------------------------- learned scores


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk of failure of every finished run of the run day's month and of
    the same month a year before, each from a model of what came before that
    month. Saves both models and the scores."""
    clock = run_clock(spark, data_dir)
    store = _store(spark, "failure_risk_model")
    labelled = risk.labelled_runs(_t(spark, data_dir, "run_archive"), _unified(spark, data_dir), _t(spark, data_dir, "job_catalog"))
    features = store.write(risk.risk_features(store.write(labelled, "labelled_runs")), "risk_features")
    scores = []
    for year in (clock.as_of.year - 1, clock.as_of.year):
        month = dt.date(year, clock.as_of.month, 1)
        if features.where(F.col("start_time") < month.strftime("%Y%m%d")).isEmpty():
            continue
        model = risk.fit_risk(features, month)
        model.save(store.path(f"model_{month:%Y%m}"))
        scores.append(risk.score_risk(model, features, month))
    if not scores:
        raise ValueError("no finished runs before the months to score")
    return store.write(functools.reduce(DataFrame.unionByName, scores), "failure_risk_scores")


def runtime_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration profiles per job, time band and day type, and every run scored against them."""
    store = _store(spark, "runtime_anomaly_model")
    profiles, flagged = models.runtime_anomalies(_unified(spark, data_dir))
    store.write(profiles, "runtime_profiles")
    return flagged


def blacklist_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs ranked by a learned risk of needing the blacklist."""
    clock = run_clock(spark, data_dir)
    catalog = _t(spark, data_dir, "job_catalog")
    names = reports.job_config_names(catalog, _t(spark, data_dir, "job_params"))
    parsed, rows = _listing(spark, data_dir, feed="blacklist")
    listed = (
        _t(spark, data_dir, "job_blacklist")
        .select("job_name")
        .unionByName(monitoring.latest_blacklist(parsed, feeds.read_blacklist_feed(rows), catalog).select("job_name"))
        .where(F.col("job_name").isNotNull())
    )
    features = models.blacklist_features(_unified(spark, data_dir), catalog, names, _closure(spark, data_dir), clock.as_of)
    return models.blacklist_risk(features, listed)


# ---------------------------------------------------------------- ownership and coverage


def unowned_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs no team owns, per month and folder, counted on runs: the list to assign."""
    clock, window = _report_window(spark, data_dir)
    return analytics.unowned_failures(
        _unified(spark, data_dir, window),
        _t(spark, data_dir, "job_inventory"),
        _t(spark, data_dir, "job_temporary"),
        reports.latest_folder_reservation(_t(spark, data_dir, "folder_inventory")),
        clock.as_of,
    )


def hourly_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs and failure share by start hour and weekday, to place maintenance windows."""
    clock, window = _report_window(spark, data_dir)
    return analytics.hourly_failure_profile(_unified(spark, data_dir, window), clock.as_of)


def error_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, failed runs and the share of them that the error log explains."""
    clock, window = _report_window(spark, data_dir)
    return analytics.error_log_coverage(_unified(spark, data_dir, window), _t(spark, data_dir, "job_error"), clock.as_of)
