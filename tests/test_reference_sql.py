"""Each dataset with reference SQL equals that SQL run by DuckDB, as multisets."""

from __future__ import annotations

import pytest

from jobwatch import jobs
from jobwatch.clock import run_clock
from jobwatch.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize(
    "name", ["failure_report", "blacklist_candidates", "unify_runs", "job_runtime_stats", "stale_blacklist_entries",
             "unmatched_error_rows", "latest_folder_reservation", "team_failure_scorecard", "report_fanout_runs"]
)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    clock = run_clock(spark, odd_dir)
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, reference_sql(name, clock.as_of, clock.now))
