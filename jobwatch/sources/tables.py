"""Reading and writing the stored tables.

Tables are Parquet folders named after the table. A job never overwrites a
table it reads: it writes the next version to a new location, so a run that
stops part way can be repeated from the tables as they were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    where=None,
) -> DataFrame:
    """Full, projected or filtered scan; projection and filter reach the reader."""
    df = spark.read.parquet(table_path(data_dir, name))
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    return df


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``. Storage errors are raised, not taken for its absence."""
    try:
        spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


class TableStore:
    """Writes result tables under one folder and reads them back.

    Reading back cuts the lineage: later steps start from the written files
    instead of recomputing the plan that produced them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema, partition_by)

    def read(self, name: str, schema=None, partition_by: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self.path(name))
        if schema is not None:
            df = df.select(*[F.col(f.name) for f in schema.fields])
        return df


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A table of a relational store; with a numeric partition column the read
    is split into ``num_partitions`` range queries run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    mode: str = "overwrite",
) -> None:
    """Replaces (or appends to) a table of a relational store, in insert batches."""
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option(
        "batchsize", batch_size
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
