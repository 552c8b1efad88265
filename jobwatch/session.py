"""Spark session settings and the shared output folder.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder holds reliable checkpoints that cut
long lineages in iterative jobs.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution for runtime re-planning
# (coalescing, skew splitting, broadcast conversion) and UTC times.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Landed pages run to tens of kilobytes each; small Arrow batches keep a
    # parser task's memory flat whatever the partition size.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(app_name: str = "jobwatch", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` overrides them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


FALLBACK_KEY = "jobwatch.shared.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    A checkpoint folder set on the context counts too. Only a local session
    without either gets a scratch folder of its own; a cluster session must
    name a folder every executor can reach.
    """
    sc = spark.sparkContext
    d = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir")
        or spark.conf.get(FALLBACK_KEY, None)
        or sc.getCheckpointDir()
    )
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="jobwatch-")
        sc.setCheckpointDir(f"{d}/lineage")
        spark.conf.set(FALLBACK_KEY, d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` write under the shared folder."""
    d = shared_dir(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{d}/lineage")
    return d


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/jobwatch/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
