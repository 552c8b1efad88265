"""Hard negatives for contrastive training, by exact packed products.

An anchor's positives are the most similar vectors of its own label. Its hard
negatives are vectors of other labels that come close to a positive's score,
but not so close that they may be unlabelled positives.

Scores are integer inner products. Several candidates lie side by side in one
wide number: their components are made non-negative and put into separate
fields, so that one multiplication for each component of the anchor scores all
of them at once. Products stay below 2**53 and are exact in double precision.

Anchors and rows are dealt into blocks, and each pair of blocks is one task's
work. Only the best few of a block leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.storage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
LEAST_PERCENT = 50
MOST_PERCENT = 95
"""A hard negative's score lies between these percentages of the positive's."""

ANCHOR_BLOCK = 1_024
ROW_BLOCK = 8_192
_EXACT_BITS = 53
_NONE = -(1 << 62)


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices, ``(anchors, rows)``."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    largest = (int(anchors.max()) - low_a) * (int(rows.max()) - low_r) * anchors.shape[1]
    width = max(1, largest.bit_length())
    if width > _EXACT_BITS:  # numbers too large for a field of their own
        return anchors.astype(object) @ rows.astype(object).T
    a, r = anchors - low_a, rows - low_r
    fields = _EXACT_BITS // width
    each = -(-len(r) // fields)
    wide = np.zeros((each, r.shape[1]), np.int64)
    for i in range(fields):
        part = r[i * each : (i + 1) * each]
        wide[: len(part)] += part << (i * width)
    product = (a.astype(np.float64) @ wide.astype(np.float64).T).astype(np.int64)
    scores = np.concatenate([(product >> (i * width)) & ((1 << width) - 1) for i in range(fields)], axis=1)[:, : len(r)]
    # Take out what the offsets added.
    scores += low_r * a.sum(axis=1)[:, None]
    scores += low_a * rows.sum(axis=1)
    return scores


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    at = lists.offsets.to_numpy().astype(np.int64)
    lengths = np.diff(at)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.values.to_numpy()[at[0] : at[-1]]
    return out


def _width(*tables: pa.Table) -> int:
    return max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in tables)


def _ranked(scores: np.ndarray) -> np.ndarray:
    """Distinct keys that order each line by score, then by the earlier column first."""
    n = scores.shape[1]
    return scores * n + np.arange(n - 1, -1, -1)


def _best_positives(anchors: pa.Table, rows: pa.Table, wanted: int) -> pa.Table:
    """For each anchor of a block the best rows of its label in another block."""
    rows = rows.sort_by("vec_id")
    width = _width(anchors, rows)
    a, r = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    a_ids, r_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    a_labels, r_labels = (np.array(t["label"].to_pylist(), object) for t in (anchors, rows))
    found = []
    for label in set(a_labels.tolist()) & set(r_labels.tolist()):
        x, y = np.flatnonzero(a_labels == label), np.flatnonzero(r_labels == label)
        for part in np.array_split(x, len(x) // 128 + 1):
            keys = _ranked(packed_products(a[part], r[y]))
            keys[a_ids[part][:, None] == r_ids[y]] = _NONE
            best = np.sort(keys, axis=1)[:, -wanted:]
            line, place = np.nonzero(best > _NONE)
            key = best[line, place]
            found.append((a_ids[part][line], r_ids[y][(len(y) - 1 - key % len(y)).astype(np.int64)], key // len(y)))
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _hard_negatives(anchors: pa.Table, rows: pa.Table, wanted: int, least: int, most: int) -> pa.Table:
    """For each positive of a block's anchors the best rows of other labels in its band."""
    rows = rows.sort_by("vec_id")
    width, n = _width(anchors, rows), len(rows)
    a, r = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    r_ids = rows["vec_id"].to_numpy()
    a_labels, r_labels = (np.array(t["label"].to_pylist(), object) for t in (anchors, rows))
    positives = anchors["positives"].to_pylist()
    ids = anchors["vec_id"].to_pylist()
    found = []
    for part in np.array_split(np.arange(len(a)), len(a) // 128 + 1):
        keys = _ranked(packed_products(a[part], r))
        keys[a_labels[part][:, None] == r_labels] = _NONE
        keys.sort(axis=1)
        for i, line in zip(part.tolist(), keys, strict=True):
            for p in positives[i]:
                low, high = -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100
                first, end = np.searchsorted(line, np.array([low * n, (high + 1) * n], line.dtype))
                chosen = line[max(first, end - wanted) : end]
                if len(chosen):
                    found.append((np.full(len(chosen), ids[i]), r_ids[(n - 1 - chosen % n).astype(np.int64)], chosen // n, np.full(len(chosen), p["positive_id"]), np.full(len(chosen), p["positive_score"])))
    return _table(found, ["anchor_id", "negative_id", "negative_score", "positive_id", "positive_score"])


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table({name: pa.array(c.tolist() if c.dtype == object else c, pa.int64()) for name, c in zip(names, columns, strict=True)})


def _first(rows: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    """The ``n`` best rows of each group with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """Hard negatives for each positive of the anchors, compared with all rows.

    ``vectors`` holds ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is
    a condition on ``vec_id``. Components are scaled by 256 and rounded down.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller
    ``vec_id``.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part. Of rows that share an id one counts: the one with
    the least label, then vector. Shorter vectors count as ending in zeros.
    Anchors without positives or without rows in the band give no rows, and an
    empty table gives an empty one.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(
        vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct("label", whole.alias("vector"))).alias("row"))
        .select("vec_id", "row.*"),
        "vectors",
    )
    anchors = rows.filter(is_anchor)
    row_blocks, anchor_blocks = (max(1, -(-part.count() // size)) for part, size in ((rows, ROW_BLOCK), (anchors, ANCHOR_BLOCK)))

    def dealt(part: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return part.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    def compare(some: DataFrame, function, schema: str) -> DataFrame:
        left = dealt(some, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("anchor_block", "row_block")
        right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("anchor_block", "row_block")
        return left.cogroup(right).applyInArrow(function, schema)

    near = compare(anchors, lambda a, r: _best_positives(a, r, positives), "anchor_id long, positive_id long, positive_score long")
    best = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = compare(
        stored(anchors.join(listed, "vec_id"), "anchors"),
        lambda a, r: _hard_negatives(a, r, negatives, least_percent, most_percent),
        "anchor_id long, negative_id long, negative_score long, positive_id long, positive_score long",
    )
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
