"""Exact and approximate statistics that stay distributed under skew.

Exact percentiles first reduce the values to (group, value, count), so a
group's window partition holds its distinct values rather than its rows; a
job with a third of all runs still has only as many distinct durations as
there are hundredths of a minute in its range. Top-k ranks the distinct values
of the measure, each with its number of rows, so that rows which tie are never
gathered in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.session import ensure_checkpoint_dir


def exact_percentiles(
    df: DataFrame, group: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Per group: n and, for each ``name -> X``, the least value d such that at
    least X% of the group's values are at most d (an observed value)."""
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumns(
        {"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(Window.partitionBy(*group))}
    )
    aggs = [F.first("_n").alias("n")]
    for name, x in percents.items():
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * x, F.col(value))).alias(name))
    return cum.groupBy(*group).agg(*aggs)


def top_k_with_ties(counts: DataFrame, measure: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + number of rows with a strictly larger measure) is at most k.

    The k-th largest measure is found with a distributed top-k; at most k
    distinct values reach it, and only those are ranked. Rows with a null
    measure have no rank.
    """
    boundary = counts.orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure)).first()[0]
    return top_k_per_group(counts.where(F.col(measure) >= F.lit(boundary)), [], measure, k, rank_name)


def top_k_per_group(counts: DataFrame, group: Sequence[str], measure: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows ranked at most k within their group by descending measure, ties kept, nulls last.

    A group may hold most rows (one error type, say), and most of them may
    tie. The window sees one row for each distinct value of a group; the ranks
    it keeps, at most k for each group, are joined back to the rows.
    """
    sizes = counts.groupBy(*group, measure).agg(F.count("*").alias("_n"))
    above = Window.partitionBy(*group).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.withColumn(rank_name, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int")).where(F.col(rank_name) <= k)
    keys = [*group, measure]
    ranks = ranks.select(*[F.col(c).alias(f"_ranked_{c}") for c in keys], rank_name)
    same = [F.col(c).eqNullSafe(F.col(f"_ranked_{c}")) for c in keys]
    return counts.join(ranks, same).select(*counts.columns, rank_name)


def global_rank(df: DataFrame, measure: str, rank_name: str = "rank", partitions: int | None = None) -> DataFrame:
    """SQL rank by descending ``measure`` over the whole frame, without one task.

    Rows are range-partitioned by the measure, so equal values share a
    partition and partitions hold consecutive value ranges; each row's rank
    is its rank inside its partition plus the number of rows in the
    partitions before it. The offset table has one row per partition.
    """
    n = partitions or max(2 * df.sparkSession.sparkContext.defaultParallelism, 1)
    ensure_checkpoint_dir(df.sparkSession)
    # Kept, so that ranks and partition sizes come from the same ranges: each run of a range partitioning samples anew.
    ranged = df.repartitionByRange(n, F.col(measure).desc()).withColumn("_p", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_r", F.rank().over(Window.partitionBy("_p").orderBy(F.col(measure).desc())))
    sizes = ranged.groupBy("_p").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        local.join(F.broadcast(offsets.select("_p", "_off")), "_p")
        .withColumn(rank_name, (F.col("_off") + F.col("_r")).cast("int"))
        .drop("_p", "_r", "_off")
    )
