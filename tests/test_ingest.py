"""Feed ingestion: replace rules of the two run feeds, and the page-by-page fold."""

from __future__ import annotations

import datetime as dt
import itertools

from jobwatch.operators.runs import RUN_COLUMNS
from jobwatch.plans import reports
from jobwatch.sources import feeds

NOW = dt.datetime(2027, 1, 1)
T0 = dt.datetime(2026, 12, 30, 8)
RUN_SCHEMA = (
    "job_id long, job_name string, order_id string, folder string, application string, sub_application string, "
    "order_date string, start_time string, end_time string, host string, run_as string, execution_status string, "
    "source_origin string, create_date timestamp_ntz, update_date timestamp_ntz"
)
LISTING_SCHEMA = (
    "page_id long, fetched_at timestamp_ntz, row_pos int, order_id string, job_name string, folder string, "
    "application string, sub_application string, order_date string, start_time string, end_time string, "
    "host string, run_as string, execution_status string"
)


def stored_row(name, oid, start, status, end=" "):
    return (7, name, oid, "F", "A", "S", "20261230", start, end, "h", "r", status, "AJF", dt.datetime(2026, 12, 30), None)


def listing(page, pos, name, oid, start, status, end=" ", hours=0):
    return (page, T0 + dt.timedelta(hours=hours), pos, oid, name, "F", "A", "S", "20261230", start, end, "h", "r", status)


def catalog(spark):
    return spark.createDataFrame([(7, "J1"), (8, "J1"), (9, "J2")], "job_id long, job_name string")


def by_key(rows):
    return {(r.job_name, r.order_id): r for r in rows}


def test_repeated_jobs_and_conform(spark):
    from jobwatch.operators import runs as R

    runs = spark.createDataFrame(
        [stored_row("J1", "o1", "20261201000000", "OK"), stored_row("J1", "o2", "20261202000000", "OK"),
         stored_row("J2", "o3", "20261201000000", "OK")],
        RUN_SCHEMA,
    )
    assert [r.job_name for r in R.repeated_jobs(runs).collect()] == ["J1"]
    assert R.runs_of_repeated_jobs(runs).count() == 2
    pages = spark.createDataFrame([listing(1, 1, None, "o", "s", "OK"), listing(1, 2, "J1", "o", "s", "OK")], LISTING_SCHEMA)
    conformed = R.conform_runs(R.drop_unnamed_runs(pages), "AJF")
    assert conformed.columns[:15] == RUN_COLUMNS and [r.source_origin for r in conformed.collect()] == ["AJF"]


def test_blacklist_changes_between_listings(spark):
    def page(*names):
        cells = "".join(f"<tr><td>{i}</td><td>{n}</td><td>F</td><td></td><td>c</td></tr>" for i, n in enumerate(names, 1))
        return f'<table class="x tablesorter"><tr><th>n</th><th>job</th></tr>{cells}</table>'

    hours = {5: 0, 2: 1, 3: 1, 4: 2, 1: 3, 6: 4}
    html = {5: page("A", "B", "B"), 2: page("B", "C"), 3: page("B", "C"), 4: "<p>Session expired</p>", 1: page(), 6: page("A")}
    rows = [(i, "blacklist", "", T0 + dt.timedelta(hours=hours[i]), html[i]) for i in html] + [(9, "active", "", T0, page("Z"))]
    parsed = feeds.parse_pages(spark.createDataFrame(rows, "page_id long, feed string, url string, fetched_at timestamp_ntz, html string"))
    got = reports.blacklist_feed_changes(parsed, feeds.read_blacklist_feed(feeds.extract_feed_tables(parsed)))
    assert sorted((r.page_id, r.job_name, r.change) for r in got.collect()) == [
        (1, "B", "removed"), (1, "C", "removed"), (2, "A", "removed"), (2, "C", "added"), (6, "A", "added"),
    ]
