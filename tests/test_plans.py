"""Physical plan checks: pushed filters, pruned columns, no Cartesian products."""

from __future__ import annotations

from jobwatch import jobs
from jobwatch.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_filtered_and_pruned(spark, sf001):
    inputs = jobs._report_inputs(spark, sf001, None)
    text = plan_text(reports.failure_report(**inputs))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time,202609)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_no_cartesian_products_anywhere(spark, sf001):
    for name in ["blacklist_candidates", "report_fanout_runs", "unmatched_error_rows", "stale_blacklist_entries",
                 "job_dependencies", "blacklist_aging", "monthly_failure_summary", "long_running_runs"]:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text, name
        assert "BroadcastNestedLoopJoin" not in text, name


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_python_only_in_document_parsers(spark, sf001):
    jvm_only = ["failure_report", "monthly_failure_summary", "job_runtime_stats", "approx_top_failing_jobs",
                "unify_runs", "run_categories", "dependency_levels", "team_failure_scorecard"]
    for name in jvm_only:
        text = plan_text(getattr(jobs, name)(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), name
    parsing = plan_text(jobs.extract_jobs(spark, sf001))
    assert "MapInPandas" in parsing and "BatchEvalPython" not in parsing


def test_month_partitions_are_pruned(spark, sf001):
    from pyspark.sql import functions as F

    compacted = jobs.compact_run_history(spark, sf001)
    one = compacted.where(F.col("period") == "202611")
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(period" in text and "(period" in text and "202611" in text
    assert one.count() == jobs._t(spark, sf001, "run_history").where(F.col("start_time").startswith("202611")).count()
