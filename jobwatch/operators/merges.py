"""Keyed merges of a batch into a stored table.

Plain Parquet tables have no ``MERGE``, and a job must not overwrite the
table it reads, so every merge is a pure function from (target, batch) to
the next table. Batches are ordered by a sequence column (``seq``, any
orderable type): when several batch rows share a key, the order decides
which one inserts and which one's values stay, exactly as if the rows were
applied one by one. The per-key collapse is an aggregation (``min_by`` /
``max_by``), so no key's rows ever need to sit in one task together, and the
collapsed batch meets the target in a single join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import columns as C

AUDIT = ["create_date", "update_date"]


def _now(now: dt.datetime) -> Column:
    return F.lit(now).cast("timestamp_ntz")


def stamp_audit(df: DataFrame, now: dt.datetime, updated: bool = True) -> DataFrame:
    """Sets create_date to now, and update_date to now or null."""
    return df.withColumns(
        {"create_date": _now(now), "update_date": _now(now) if updated else F.lit(None).cast("timestamp_ntz")}
    )


def _ci_keys(df: DataFrame, keys: Sequence[str], ignore_case: bool) -> DataFrame:
    return df.withColumns({f"_k_{k}": C.ci(k) if ignore_case else F.col(k) for k in keys})


def last_per_key(batch: DataFrame, keys: Sequence[str], seq: str = "seq", ignore_case: bool = True) -> DataFrame:
    """The last batch row per key by ``seq``."""
    k = [f"_k_{c}" for c in keys]
    w = Window.partitionBy(*k).orderBy(F.col(seq).desc())
    return (
        _ci_keys(batch, keys, ignore_case)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn", *k)
    )


def upsert_replace(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    now: dt.datetime,
    seq: str = "seq",
    ignore_case: bool = True,
) -> DataFrame:
    """Whole-row upsert: the last batch row per key replaces every stored row
    with that key or is added; both audit dates become ``now``."""
    cols = target.columns
    fresh = stamp_audit(last_per_key(batch, keys, seq, ignore_case), now).select(*cols)
    k = [f"_k_{c}" for c in keys]
    fresh_keys = _ci_keys(fresh, keys, ignore_case).select(*k)
    kept = _ci_keys(target, keys, ignore_case).join(fresh_keys, k, "left_anti").select(*cols)
    return kept.unionByName(fresh)


def merge_shared_columns(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    now: dt.datetime,
    seq: str = "seq",
    ignore_case: bool = True,
) -> DataFrame:
    """Insert-or-update with per-column updates, applied in ``seq`` order.

    A batch row whose key is stored, or was inserted by an earlier batch row,
    sets only ``update_columns`` (nulls included) and update_date = now; any
    other is inserted with its values, create_date = now and update_date null.
    """
    cols = target.columns
    k = [f"_k_{c}" for c in keys]
    data_cols = [c for c in cols if c not in AUDIT]
    b = _ci_keys(batch, keys, ignore_case)
    collapsed = b.groupBy(*k).agg(
        F.min_by(F.struct(*[F.col(c) for c in data_cols]), F.col(seq)).alias("_first"),
        F.max_by(F.struct(*[F.col(c) for c in update_columns]), F.col(seq)).alias("_last"),
        F.count("*").alias("_n"),
    )
    t = _ci_keys(target, keys, ignore_case).withColumn("_stored", F.lit(True))
    j = t.join(collapsed, k, "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    has_batch = F.col("_n").isNotNull()
    out = []
    for c in cols:
        if c == "create_date":
            v = F.when(stored, F.col(c)).otherwise(_now(now))
        elif c == "update_date":
            touched = (stored & has_batch) | (~stored & (F.col("_n") >= 2))
            v = F.when(touched, _now(now)).when(stored, F.col(c)).otherwise(F.lit(None).cast("timestamp_ntz"))
        elif c in update_columns:
            v = (
                F.when(stored & has_batch, F.col(f"_last.{c}"))
                .when(stored, F.col(c))
                .when(F.col("_n") >= 2, F.col(f"_last.{c}"))
                .otherwise(F.col(f"_first.{c}"))
            )
        else:
            v = F.when(stored, F.col(c)).otherwise(F.col(f"_first.{c}"))
        out.append(v.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)


def insert_missing(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    now: dt.datetime,
    seq: str = "seq",
    ignore_case: bool = True,
) -> DataFrame:
    """Adds batch rows whose key is neither stored nor inserted by an earlier
    batch row; the stored row always wins. Inserted rows get create_date =
    now and update_date null."""
    cols = target.columns
    k = [f"_k_{c}" for c in keys]
    w = Window.partitionBy(*k).orderBy(F.col(seq))
    first = (
        _ci_keys(batch, keys, ignore_case)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )
    stored_keys = _ci_keys(target, keys, ignore_case).select(*k)
    fresh = first.join(stored_keys, k, "left_anti").drop(*k)
    fresh = stamp_audit(fresh, now, updated=False).select(*cols)
    return target.select(*cols).unionByName(fresh)


def reload(batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Replaces a table wholesale with the batch, repeats included, stamping both dates."""
    return stamp_audit(batch, now)


def prune_missing(target: DataFrame, keep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key appears in ``keep``; null keys in ``keep`` are ignored."""
    k = keep.select(*keys)
    for c in keys:
        k = k.where(F.col(c).isNotNull())
    return target.join(k.distinct(), list(keys), "left_semi")


def cascade_delete(params: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Parameters of the removed jobs go; existing orphans stay."""
    return params.join(removed_ids.select("job_id").distinct(), "job_id", "left_anti")


def anti_join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Left rows that equal no right row on ``cols``, nulls equal to nulls."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(r, cond, "left_anti")


def semi_join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(r, cond, "left_semi")
