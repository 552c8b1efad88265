"""Filters of keys that are small enough for every task, however many keys there are.

A filter lets all its keys through and some others too, more of them the more
keys it holds. It only spares work: what passes is compared exactly later on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
"""A filter has two to this power bits, 16 MB."""

_BLOCK_BITS = 6


def place(key: Column | str) -> Column:
    """The bit of a key."""
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS))


def key_filter(rows: DataFrame, key: str) -> Broadcast:
    """The filter of all values of a column."""

    def mark(table: pa.Table) -> pa.Table:
        bits = np.zeros(1 << (BITS - _BLOCK_BITS), bool)
        bits[table["bit"].to_numpy() & (len(bits) - 1)] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bit = place(key).alias("bit")
    marked = rows.select(bit, F.shiftright(bit, BITS - _BLOCK_BITS).alias("block")).distinct().groupBy("block").applyInArrow(mark, "block long, bits binary").toArrow()
    out = np.zeros((1 << _BLOCK_BITS, 1 << (BITS - _BLOCK_BITS - 3)), np.uint8)
    for block, bits in zip(marked["block"].to_pylist(), marked["bits"].to_pylist(), strict=True):
        out[block] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(out.ravel())


def passes(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places are set."""
    return ((bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).astype(bool)
