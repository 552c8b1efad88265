"""Jobs that must hold at size or on rows that the landed tables rarely have."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobwatch.functions.columns import run_minutes
from jobwatch.operators import graph
from jobwatch.operators.stats import global_rank
from jobwatch.plans.models import runtime_anomalies
from jobwatch.sources import feeds


def test_global_rank_over_a_million_rows(spark):
    rows = spark.range(1_200_000).withColumn("score", F.xxhash64("id")).withColumn("extra", F.col("id").cast("string"))
    ranked = global_rank(rows, "score")
    assert ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (1_200_000, 1, 1_200_000)
    after = F.lag("score").over(Window.orderBy("rank"))
    assert ranked.filter("rank % 1000 < 2").withColumn("before", after).filter("before < score").count() == 0


def test_pagerank_says_when_it_is_not_done(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        graph.pagerank(edges, max_rounds=2)


def test_durations_in_a_zone_with_summer_time(spark):
    rows = spark.createDataFrame([("20261101003000", "20261101023000"), ("20261101003000", "")], "s string, e string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        minutes = [r[0] for r in rows.select(run_minutes("s", "e")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert minutes == [120, None]


def test_runs_of_rare_jobs_are_scored_without_a_flag(spark):
    row = ("o1", "20260101", "rare", "20260101000000", "20260101001000")
    runs = spark.createDataFrame([row], "order_id string, order_date string, job_name string, start_time string, end_time string")
    _, scored = runtime_anomalies(runs)
    found = scored.collect()
    assert len(found) == 1
    assert found[0].upper_fence is None
    assert found[0].is_anomaly is False


def test_only_the_wanted_feed_is_parsed(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/feed_pages.parquet")
    plan = feeds.parse_pages(pages, "active")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInPandas") < plan.index("Filter") and "active" in plan
