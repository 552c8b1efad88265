"""Learned scores over the run history, with Spark ML.

All features are DataFrame expressions and aggregations; training and
scoring run as Spark ML pipelines, so nothing is collected to the driver
except model coefficients and evaluation metrics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.operators import stats
from jobwatch.operators.runs import RUN_KEY

def runtime_profiles(durations: DataFrame, min_runs: int = 5) -> DataFrame:
    """Per job, time band (6-hour block) and day type: quartiles of duration.

    Cells with fewer than ``min_runs`` durations fall back to the job's whole
    profile, and are null for jobs with fewer than that in all. Quartiles come from a one-pass quantile summary per group."""
    q = F.percentile_approx("execution_time", [0.25, 0.5, 0.75], 1000)
    cells = durations.groupBy("job_name", "hour_band", "day_type").agg(F.count("*").alias("n"), q.alias("_q"))
    jobs = durations.groupBy("job_name").agg(F.count("*").alias("job_n"), q.alias("_jq"))
    prof = cells.join(jobs, "job_name")
    use_cell = F.col("n") >= min_runs
    pick = F.when(use_cell, F.col("_q")).otherwise(F.col("_jq"))
    known = F.col("job_n") >= min_runs
    return prof.select(
        "job_name", "hour_band", "day_type", "n",
        *(F.when(known, pick[i].cast("double")).alias(name) for i, name in enumerate(("q1", "median", "q3"))),
    )


def with_profile_keys(runs: DataFrame) -> DataFrame:
    ts = C.packed_timestamp("start_time")
    return runs.select(
        *RUN_KEY,
        C.run_minutes("start_time", "end_time").alias("execution_time"),
        (F.floor(F.hour(ts) / 6) * 6).cast("int").alias("hour_band"),
        F.when(F.dayofweek(ts).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"),
    ).where(F.col("execution_time").isNotNull() & F.col("hour_band").isNotNull())


def runtime_anomalies(runs: DataFrame, fence: float = 3.0, min_runs: int = 5) -> tuple[DataFrame, DataFrame]:
    """Flags runs whose duration lies outside the interquartile fences of
    their job's profile for the time band and day type. Runs of jobs without a
    profile are kept, with null fences and no flag; returns (profiles, scored runs)."""
    d = with_profile_keys(runs)
    profiles = runtime_profiles(d, min_runs)
    iqr = F.when(F.col("q3").isNotNull(), F.greatest(F.col("q3") - F.col("q1"), F.lit(0.01)))
    scored = d.join(profiles.drop("n"), ["job_name", "hour_band", "day_type"]).select(
        *RUN_KEY,
        "execution_time",
        "hour_band",
        "day_type",
        F.col("median").alias("expected_minutes"),
        (F.col("q1") - F.lit(fence) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(fence) * iqr).alias("upper_fence"),
        ((F.col("execution_time").cast("double") - F.col("median")) / iqr).alias("anomaly_score"),
    )
    flagged = scored.withColumn(
        "is_anomaly",
        F.coalesce((F.col("execution_time") > F.col("upper_fence")) | (F.col("execution_time") < F.col("lower_fence")), F.lit(False)),
    )
    return profiles, flagged


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Longest run of consecutive failing days per job, and failing days overall."""
    days = (
        runs.where(F.coalesce(C.is_failed("execution_status"), F.lit(False)))
        .select("job_name", C.start_day("start_time").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("job_name").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w).cast("int")))
    lengths = islands.groupBy("job_name", "_grp").agg(F.count("*").alias("_len"))
    return lengths.groupBy("job_name").agg(
        F.max("_len").alias("max_failure_streak"), F.sum("_len").alias("failing_days")
    )


BLACKLIST_FEATURES = [
    "failure_rate", "log_runs", "max_failure_streak", "failing_days", "recent_failing_days",
    "downstream_jobs", "direct_children", "n_fathers", "has_config", "is_apx",
]


def blacklist_features(
    runs: DataFrame, catalog: DataFrame, config_names: DataFrame, closure: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per job: reliability, failure streaks, ownership signals and graph position."""
    recent_from = (as_of - dt.timedelta(days=30)).strftime("%Y%m%d")
    failed = F.coalesce(C.is_failed("execution_status"), F.lit(False))
    per_job = runs.groupBy("job_name").agg(
        (F.sum(failed.cast("double")) / F.count("*")).alias("failure_rate"),
        F.log1p(F.count("*").cast("double")).alias("log_runs"),
        F.countDistinct(F.when(failed & (C.start_day_text("start_time") >= recent_from), C.start_day_text("start_time"))).alias(
            "recent_failing_days"
        ),
    )
    streaks = failure_streaks(runs)
    down = (
        closure.where(F.col("ancestor") != F.col("descendant"))
        .groupBy(F.col("ancestor").alias("job_name"))
        .agg(
            F.countDistinct("descendant").alias("downstream_jobs"),
            F.countDistinct(F.when(F.col("distance") == 1, F.col("descendant"))).alias("direct_children"),
        )
    )
    up = (
        closure.where((F.col("distance") == 1) & (F.col("ancestor") != F.col("descendant")))
        .groupBy(F.col("descendant").alias("job_name"))
        .agg(F.countDistinct("ancestor").alias("n_fathers"))
    )
    owners = (
        catalog.where(F.col("job_name").isNotNull())
        .groupBy("job_name")
        .agg(F.max(C.is_apx_folder("folder").cast("double")).alias("is_apx"))
    )
    configs = (
        config_names.where(F.col("json_name").isNotNull() & (F.col("json_name") != ""))
        .select("job_name")
        .distinct()
        .withColumn("has_config", F.lit(1.0))
    )
    return (
        per_job.join(streaks, "job_name", "left")
        .join(down, "job_name", "left")
        .join(up, "job_name", "left")
        .join(owners, "job_name", "left")
        .join(configs, "job_name", "left")
        .fillna(0, subset=BLACKLIST_FEATURES)
    )


def blacklist_risk(features: DataFrame, listed_names: DataFrame) -> DataFrame:
    """Fits listed-vs-unlisted on the job features and ranks jobs by the learned risk."""
    listed = listed_names.select("job_name").distinct().withColumn("_listed", F.lit(1.0))
    data = features.join(listed, "job_name", "left").withColumn("label", F.coalesce("_listed", F.lit(0.0)))
    positives = data.agg(F.sum("label")).first()[0] or 0.0
    total = data.count()
    vec = VectorAssembler(inputCols=[c for c in BLACKLIST_FEATURES], outputCol="features")
    ready = vec.transform(data.select("job_name", "label", *[F.col(c).cast("double") for c in BLACKLIST_FEATURES]))
    if positives == 0 or positives == total:
        scored = ready.withColumn("risk_score", F.col("failure_rate"))
    else:
        # Weight the rare listed class up so it counts as much as the rest.
        w = (total - positives) / positives
        ready = ready.withColumn("_w", F.when(F.col("label") == 1.0, F.lit(w)).otherwise(F.lit(1.0)))
        model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="_w", maxIter=100, regParam=0.01).fit(
            ready
        )
        scored = model.transform(ready).withColumn("risk_score", vector_to_array("probability")[1])
    ranked = stats.global_rank(scored, "risk_score", "risk_rank")
    return ranked.select(
        "job_name",
        "risk_score",
        "risk_rank",
        (F.col("label") == 1.0).alias("is_blacklisted"),
        "failure_rate",
        F.col("max_failure_streak").cast("bigint").alias("max_failure_streak"),
        F.col("downstream_jobs").cast("bigint").alias("downstream_jobs"),
    )
