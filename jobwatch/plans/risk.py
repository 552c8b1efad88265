"""The risk that a run fails, from what is known when it starts.

Failures come in bad weeks of a job, on bad hosts and at bad hours. For each
run these show in the outcomes of runs that had ended on earlier days: over all
time and over the last days, for its job, host, node group, start hour and host
at that hour. A logistic regression weighs them.

Outcomes are summed up by key and day before any window, so a job with a large
part of all runs has one row for each day, like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.operators.runs import ORDER_KEY, RUN_KEY

RECENT_DAYS = {
    "job_name": (3, 7, 30),
    "host": (7,),
    "node_id": (),
    "hour": (),
    "host_hour": (),
}
"""For each key the spans, besides all time, over which its earlier outcomes count."""

PRIOR_RUNS = 5.0
"""A key's failure rate starts from the overall one, as if it had so many runs at that rate."""


def labelled_runs(archive: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Finished runs of both tables with their outcome and what was known at their start."""
    columns = [*RUN_KEY, "end_time", "host", "execution_status"]
    nodes = catalog.where(F.col("job_name").isNotNull()).groupBy("job_name").agg(F.min_by("node_id", "job_id").alias("node_id"))
    failed, succeeded = (F.coalesce(is_so("execution_status"), F.lit(False)) for is_so in (C.is_failed, C.is_succeeded))
    hour = F.coalesce(F.substring("start_time", 9, 2), F.lit(""))
    attempts = Window.partitionBy(*ORDER_KEY).orderBy("start_time")
    return (
        archive.select(*columns)
        .unionByName(runs.select(*columns))
        .withColumn("attempt", F.row_number().over(attempts).cast("double"))
        .where(failed | succeeded)
        .join(nodes, "job_name", "left")
        .select(
            *RUN_KEY,
            failed.cast("double").alias("label"),
            "attempt",
            F.coalesce("host", F.lit("")).alias("host"),
            F.coalesce("node_id", F.lit("")).alias("node_id"),
            hour.alias("hour"),
            F.concat_ws(" ", F.coalesce("host", F.lit("")), hour).alias("host_hour"),
            F.unix_date(C.start_day("start_time")).alias("start_day"),
            F.unix_date(C.start_day("end_time")).alias("end_day"),
        )
    )


def _earlier_outcomes(runs: DataFrame, keys: list[str], spans: tuple[int, ...], name: str) -> DataFrame:
    """For each key and start day the failures and runs that had ended on earlier days."""
    ended = runs.where("end_day is not null").groupBy(*keys, F.col("end_day").alias("day")).agg(F.sum("label").alias("failed"), F.count("*").alias("n"))
    asked = runs.where("start_day is not null").select(*keys, F.col("start_day").alias("day"), F.lit(0.0).alias("failed"), F.lit(0).cast("long").alias("n")).distinct()
    days = ended.unionByName(asked).groupBy(*keys, "day").agg(F.sum("failed").alias("failed"), F.sum("n").alias("n"))
    by_day = Window.partitionBy(*keys).orderBy("day")
    out = []
    for span in (None, *spans):
        earlier = by_day.rangeBetween(Window.unboundedPreceding if span is None else -span, -1)
        for column in ("failed", "n"):
            out.append(F.coalesce(F.sum(column).over(earlier), F.lit(0)).cast("double").alias(f"{name}_{column}_{span or 'all'}"))
    return days.select(*keys, F.col("day").alias("start_day"), *out)


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def risk_features(labelled: DataFrame) -> DataFrame:
    """The labelled runs with a column ``f_...`` for each thing that was known when they started."""
    # One row for each day; its single window runs over the calendar.
    overall = _earlier_outcomes(labelled.withColumn("everything", F.lit(1)), ["everything"], (), "overall").drop("everything")
    rows = labelled.join(overall, "start_day", "left")
    rate = (F.coalesce("overall_failed_all", F.lit(0.0)) + 1) / (F.coalesce("overall_n_all", F.lit(0.0)) + 10)
    features = [F.log("attempt").alias("f_attempt")]
    for key, spans in RECENT_DAYS.items():
        rows = rows.join(_earlier_outcomes(labelled, [key], spans, key), [key, "start_day"], "left")
        for span in ("all", *spans):
            failed, n = (F.coalesce(f"{key}_{c}_{span}", F.lit(0.0)) for c in ("failed", "n"))
            features.append((_log_odds((failed + PRIOR_RUNS * rate) / (n + PRIOR_RUNS)) - _log_odds(rate)).alias(f"f_{key}_{span}"))
    return rows.select(*RUN_KEY, "label", *features)


def fit_risk(features: DataFrame, month: dt.date) -> PipelineModel:
    """A model of the runs that started before ``month``."""
    known = features.where(F.col("start_time") < month.strftime("%Y%m%d"))
    inputs = VectorAssembler(inputCols=[c for c in features.columns if c.startswith("f_")], outputCol="features")
    return Pipeline(stages=[inputs, LogisticRegression(labelCol="label", maxIter=50, regParam=0.001)]).fit(known)


def score_risk(model: PipelineModel, features: DataFrame, month: dt.date) -> DataFrame:
    """``p_fail`` of the runs that started in ``month``."""
    rows = features.where(F.col("start_time").startswith(month.strftime("%Y%m")))
    return model.transform(rows).select(*RUN_KEY, vector_to_array("probability")[1].alias("p_fail"))
