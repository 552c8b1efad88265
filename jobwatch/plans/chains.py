"""Runs along the dependencies: what decided when a batch ended, where failures began, what to run again, and what started too early.

Dependencies link job names; here they are followed between the runs of one
order date.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.operators import graph


def _job_day() -> Column:
    return F.struct("order_date", "job_name")


def _failed() -> Column:
    return F.coalesce(C.is_failed("execution_status"), F.lit(False))


def _succeeded() -> Column:
    return F.coalesce(C.is_succeeded("execution_status"), F.lit(False))


def _links(job_days: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges between the job-days of one order date, as ``src`` and ``dst``, without those from a job to itself."""
    days = job_days.select("order_date", "job_name")
    out = days.withColumnRenamed("job_name", "src").join(edges.where("src <> dst").select("src", "dst"), "src")
    both = out.join(days.withColumnRenamed("job_name", "dst"), ["order_date", "dst"])
    return both.select(*(F.struct("order_date", F.col(end).alias("job_name")).alias(end) for end in ("src", "dst")))


# ---------------------------------------------------------------- the path that decided the end


def _last_releases(times: DataFrame, edges: DataFrame) -> DataFrame:
    """For each job, order date and start the run that released it last.

    A run releases those of a dependent job that start after it and not before
    its end. For each edge, both jobs' runs lie on one line of time, and the
    latest one before each start is a running maximum.
    """
    done = times.where("succeeded").groupBy("order_date", "job_name", "start", "end").agg(F.min(F.struct("order_id", "start_time")).alias("run"))
    fathers = done.withColumnRenamed("job_name", "src").join(edges, "src")
    # At one moment: runs that ended, then starts, then runs without duration, which release later starts only.
    ended = fathers.select(
        "order_date", "src", "dst", F.col("end").alias("at"), F.when(F.col("start") < F.col("end"), 0).otherwise(2).alias("place"), F.struct("end", "start", "run").alias("release")
    )
    starts = times.select("order_date", F.col("job_name").alias("dst"), "start").distinct()
    asked = ended.select("order_date", "src", "dst").distinct().join(starts, ["order_date", "dst"])
    line = ended.unionByName(asked.select("order_date", "src", "dst", F.col("start").alias("at"), F.lit(1).alias("place")), allowMissingColumns=True)
    before = Window.partitionBy("order_date", "src", "dst").orderBy("at", "place").rowsBetween(Window.unboundedPreceding, -1)
    latest = line.withColumn("last", F.max("release").over(before)).where("place = 1 and last is not null")
    first = F.min(F.struct((-F.col("last.end")).alias("end"), (-F.col("last.start")).alias("start"), F.col("src").alias("job_name"), F.col("last.run.order_id").alias("order_id"), F.col("last.run.start_time").alias("start_time")))
    return latest.groupBy("order_date", F.col("dst").alias("job_name"), F.col("at").alias("start")).agg(first.alias("release")).select(
        "order_date", "job_name", "start", F.struct("release.job_name", "release.order_id", "release.start_time", (-F.col("release.start")).alias("start"), (-F.col("release.end")).alias("end")).alias("release")
    )


def batch_critical_path(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """For each order date and application the chain of runs that decided when its batch ended.

    The chain ends at the group's last run and goes back to whichever run
    released it last, and so on. ``step`` counts from the earliest run.
    """
    times = graph.cut(
        runs.select(
            "order_date", "application", "job_name", "order_id", "start_time", _succeeded().alias("succeeded"),
            C.clock_seconds("start_time").alias("start"), C.clock_seconds("end_time").alias("end"),
        ).where("end >= start")
    )
    releases = graph.cut(_last_releases(times, edges))
    last = F.min(F.struct((-F.col("end")).alias("before"), (-F.col("start")).alias("begun"), "job_name", "order_id", "start_time", "start", "end")).alias("run")
    step = graph.cut(times.groupBy("order_date", "application").agg(last).select("order_date", "application", F.struct("run.job_name", "run.order_id", "run.start_time", "run.start", "run.end").alias("run"), F.lit(0).alias("back")))
    path = step
    for back in itertools.count(1):
        at = step.select("order_date", "application", "run.job_name", "run.start")
        step = graph.cut(at.join(releases, ["order_date", "job_name", "start"]).select("order_date", "application", F.col("release").alias("run"), F.lit(back).alias("back")))
        if step.isEmpty():
            break
        path = path.unionByName(step)
    in_order = Window.partitionBy("order_date", "application").orderBy(F.desc("back"))

    def minutes(seconds: Column) -> Column:
        return F.round(seconds.cast("decimal(20,0)") / 60, 2).cast("decimal(17,2)")

    return path.select(
        "order_date",
        "application",
        F.row_number().over(in_order).alias("step"),
        "run.job_name",
        "run.order_id",
        "run.start_time",
        F.date_format(C.clock_time("run.end"), C.PACKED_TS).alias("end_time"),
        minutes(F.col("run.end") - F.col("run.start")).alias("run_minutes"),
        minutes(F.col("run.start") - F.lag("run.end").over(in_order)).alias("wait_minutes"),
    )


# ---------------------------------------------------------------- where failures began


def failure_root_causes(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Each job that failed on an order date with the failed jobs upstream that nothing failed before.

    A root is listed with itself at distance 0. A job that only cycles of
    failures lead to has a null root.
    """
    failed = graph.cut(runs.where(_failed()).select("order_date", "job_name").where("order_date is not null and job_name is not null").distinct())
    links = graph.cut(_links(failed, edges))
    nodes = failed.select(_job_day().alias("node"))
    roots = graph.cut(nodes.join(links.select(F.col("dst").alias("node")), "node", "left_anti"))
    chains = graph.transitive_closure(links, roots).unionByName(roots.select(F.col("node").alias("ancestor"), F.col("node").alias("descendant"), F.lit(0).alias("distance")))
    return nodes.join(chains.withColumnRenamed("descendant", "node"), "node", "left").select(
        "node.order_date", "node.job_name", F.col("ancestor.job_name").alias("root_job_name"), F.col("distance").cast("int").alias("distance")
    )


# ---------------------------------------------------------------- what to run again


def rerun_plan(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Jobs to run again for each order date: those whose last run failed and all that depend on them.

    ``wave`` is 1 for jobs that wait for nothing in the plan, else one more
    than the greatest wave they wait for; null on a cycle and behind one.
    """
    finished = runs.where((_failed() | _succeeded()) & F.col("order_date").isNotNull() & F.col("job_name").isNotNull())
    # Of runs with the same last start, a failed one counts.
    last = F.max(F.struct("start_time", _failed().alias("failed"))).alias("last")
    days = graph.cut(finished.groupBy("order_date", "job_name").agg(last).select("order_date", "job_name", F.col("last.failed").alias("is_failed")))
    links = graph.cut(_links(days, edges))
    planned = graph.cut(graph.reachable(links, days.where("is_failed").select(_job_day().alias("node"))))
    inner = links.join(planned.withColumnRenamed("node", "src"), "src", "left_semi")
    waits = inner.groupBy(F.col("dst").alias("node")).agg(F.array_sort(F.collect_set("src.job_name")).alias("waits_for"))
    levels = graph.longest_path_levels(inner).select("node", "level", F.lit(True).alias("linked"))
    return (
        planned.join(days.select(_job_day().alias("node"), "is_failed"), "node")
        .join(waits, "node", "left")
        .join(levels, "node", "left")
        .select(
            "node.order_date",
            "node.job_name",
            "is_failed",
            F.coalesce("waits_for", F.array().cast("array<string>")).alias("waits_for"),
            F.when(F.col("linked"), F.col("level") + 1).otherwise(F.lit(1)).alias("wave"),
        )
    )


# ---------------------------------------------------------------- what started too early


def day_conditions(catalog: DataFrame, params: DataFrame) -> DataFrame:
    """``(father, child, rule)``: the jobs a job must wait for, of the same order date (ODAT) or the one before (PREV).

    Alternatives, of which one is enough, and other rules are left out.
    """
    parts = F.split("param_value", ",")
    conditions = params.where(F.lower("param_type") == "incondition").select(
        "job_id", C.ci(C.predecessor_name("param_name")).alias("key"), parts[0].alias("rule"), F.coalesce(F.get(parts, F.lit(1)), F.lit("")).alias("join")
    )
    named = catalog.where(F.col("job_name").isNotNull())
    children, fathers = named.select("job_id", F.col("job_name").alias("child")), named.select(C.ci("job_name").alias("key"), F.col("job_name").alias("father"))
    wanted = conditions.where(F.col("rule").isin("ODAT", "PREV") & (F.col("join") != "O"))
    return wanted.join(children, "job_id").join(fathers, "key").where("father <> child").select("father", "child", "rule").distinct()


def premature_runs(runs: DataFrame, conditions: DataFrame) -> DataFrame:
    """Runs that started before a job they wait for had succeeded, with when it did (null: never).

    Order dates without any run of that job say nothing and are left out.
    """
    ready = F.min(F.when(_succeeded(), C.clock_seconds("end_time"))).alias("ready")
    fathers = runs.where("order_date is not null").groupBy(F.col("job_name").alias("father"), F.col("order_date").alias("father_date")).agg(ready)
    by_date = Window.partitionBy("father").orderBy("father_date")
    fathers = fathers.withColumn("next_date", F.lead("father_date").over(by_date))
    dates = runs.select(F.col("job_name").alias("child"), "order_date").distinct().join(conditions, "child")
    same = dates.where("rule = 'ODAT'").join(fathers.withColumn("order_date", F.col("father_date")), ["father", "order_date"])
    # The father's latest earlier date: before the run's own, with none between.
    previous = dates.where("rule = 'PREV'").join(fathers, "father").where("father_date < order_date and (next_date is null or next_date >= order_date)")
    columns = ["child", "order_date", "father", "father_date", "ready"]
    starts = runs.withColumn("start", C.clock_seconds("start_time")).where("start is not null")
    return (
        starts.select("job_name", "order_id", "order_date", "start_time", "start")
        .join(same.select(*columns).unionByName(previous.select(*columns)).withColumnRenamed("child", "job_name"), ["job_name", "order_date"])
        .where("ready is null or ready > start")
        .select("job_name", "order_id", "order_date", "start_time", F.col("father").alias("father_job_name"), F.col("father_date").alias("father_order_date"), C.clock_time("ready").alias("ready_at"))
    )
