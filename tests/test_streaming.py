"""Streams over landed page files: batch boundaries, restarts and repeated pages."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jobwatch import jobs
from jobwatch.clock import run_clock
from jobwatch.operators.runs import RUN_COLUMNS, unify_runs
from jobwatch.plans import analytics
from jobwatch.sources import feeds
from jobwatch.sources.documents import extract_batches
from jobwatch.sources.tables import table_path
from jobwatch.streaming import feeds as streams


def land(pages_table, folder, groups, start_mtime=1_700_000_000, first=0):
    """Writes groups of pages as files whose modification times follow the group order."""
    os.makedirs(folder, exist_ok=True)
    for i, ids in enumerate(groups):
        part = pages_table.filter(pc.is_in(pages_table["page_id"], value_set=pa.array(ids)))
        path = os.path.join(folder, f"part-{first + i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (start_mtime + first + i, start_mtime + first + i))


def page_groups(sf001, feed, size):
    table = pq.read_table(table_path(sf001, "feed_pages"))
    rows = sorted(zip(table["fetched_at"].to_pylist(), table["page_id"].to_pylist(), table["feed"].to_pylist()))
    ids = [p for _, p, f in rows if feed is None or f == feed]
    return table, [ids[i : i + size] for i in range(0, len(ids), size)]


def history_stream(spark, sf001, landing, root):
    clock = run_clock(spark, sf001)
    return streams.run_history_stream(
        spark, landing, root, jobs._t(spark, sf001, "run_history"), jobs._t(spark, sf001, "job_catalog"), clock.now,
        max_files=1,
    )


def versioned_history_stream(spark, sf001, landing, root):
    clock = run_clock(spark, sf001)
    base = {"run_history": jobs._t(spark, sf001, "run_history").select(*RUN_COLUMNS)}
    applier = streams.history_pages_applier(jobs._t(spark, sf001, "job_catalog"), clock.now)
    return streams.run_table_stream(spark, landing, root, base, applier, max_files=2).latest("run_history")


def rows(df):
    return sorted(map(tuple, df.select(*RUN_COLUMNS).collect()), key=repr)


def test_alert_stream_once_per_run(spark, sf001, scratch):
    table, groups = page_groups(sf001, None, 5)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    land(table, landing, groups)
    first = streams.run_alert_stream(spark, landing, root, max_files=2).collect()
    again = streams.run_alert_stream(spark, landing, root, max_files=2).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    listed = streams.failed_listings(jobs._t(spark, sf001, "feed_pages"))
    key = ["job_name", "order_id", "order_date", "start_time"]
    ordered = listed.withColumn("_o", F.struct("fetched_at", "page_id", "row_pos", "feed"))
    want = ordered.groupBy(*key).agg(F.min("_o").alias("_m")).select(
        *key, F.col("_m.fetched_at").alias("first_seen"), F.col("_m.feed").alias("feed")
    )
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_stuck_stream_alerts_once_from_the_first_page(spark, sf001, scratch):
    table, groups = page_groups(sf001, None, 5)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    half = len(groups) // 2
    medians = analytics.job_medians(analytics.run_durations(jobs.unify_runs(spark, sf001)))
    land(table, landing, groups[:half])
    streams.run_stuck_stream(spark, landing, root, medians, max_files=2)
    land(table, landing, [*groups[half:], groups[0][:2]], first=half)
    got = streams.run_stuck_stream(spark, landing, root, medians, max_files=2).collect()
    known = {r.job_name: r.job_median for r in medians.collect()}
    want = {}
    listed = streams.listed_runs(jobs._t(spark, sf001, "feed_pages")).collect()
    for r in sorted(listed, key=lambda r: (r.fetched_at, r.page_id, r.row_pos)):
        name = r.job_name.strip(" \t\r\n")
        if (r.execution_status or "").lower() != "executing" or name not in known or not re.fullmatch("[0-9]{14}", r.start_time or ""):
            continue
        minutes = (r.fetched_at - dt.datetime.strptime(r.start_time, "%Y%m%d%H%M%S")).total_seconds() / 60
        if minutes > max(1, 3 * known[name]):
            want.setdefault((name, r.order_id, r.order_date, r.start_time), (r.fetched_at, round(minutes, 2), known[name]))
    assert want and len(got) == len(want)
    assert {tuple(r[:4]): (r.first_seen, float(r.running_minutes), r.job_median) for r in got} == want


def test_python_gets_few_pages_at_a_time(spark, tmp_path, monkeypatch):
    # Made-up pages: one lists a failed run, the others have no listing.
    row = "".join(f"<td>{c}</td>" for c in ["o1", "LOAD01", "F", "A", "S", "261201", "20261201010000", "20261201020000", "h", "u", "NOTOK"])
    html = F.when(F.col("id") == 0, f"<table class='tablesorter'><tr>{row}</tr></table>").otherwise("<p>none</p>")
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("active").alias("feed"), F.lit("u").alias("url"), F.lit(dt.datetime(2026, 12, 2)).cast("timestamp_ntz").alias("fetched_at"), html.alias("html"))
    pages.coalesce(1).write.parquet(str(tmp_path / "pages"))

    def few(batches):
        for pages in batches:
            assert len(pages) <= 64
            yield from extract_batches(iter([pages]))

    monkeypatch.setattr(feeds, "extract_batches", few)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        assert [r.job_name for r in streams.run_alert_stream(spark, str(tmp_path / "pages"), str(tmp_path / "alerts")).collect()] == ["LOAD01"]
        assert spark.conf.get(key) == "10000"
    finally:
        spark.conf.set(key, before)
