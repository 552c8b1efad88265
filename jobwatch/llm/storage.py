"""Intermediate tables of long jobs."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession

from jobwatch.session import new_run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` as a table in the shared folder and reads it back.

    What comes after starts from the files, so a lost executor costs little.
    """
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps.

    Spark deletes them once the garbage collectors on the driver have found
    that nothing refers to them, which an idle driver may not look for in half
    an hour. What Python lets go of in the first turn the JVM finds in the
    second one.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
