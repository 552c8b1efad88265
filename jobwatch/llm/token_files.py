"""Token ids stored as ORC, in order of document id.

ORC keeps integer columns run-length encoded in stripes that tasks read in
parallel. Row indexes and Bloom filters on ``doc_id`` let a lookup of single
documents skip stripes and row groups from their metadata alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.llm.bpe import BytePairCodec
from jobwatch.llm.buffers import text_chunks

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1_000


def write_token_files(docs: DataFrame, codec: BytePairCodec, path: str, end_id: int = 0) -> None:
    """Encodes each whole text, appends ``end_id`` and writes ``(doc_id, ids)`` to a new ORC folder.

    Files follow each other in ascending ``doc_id``, and so do the rows within
    a file. A null text counts as empty and holds the end id only; rows with
    the same or no id are all kept. An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                ids, until = shared.value.encode(data, offsets)
                closed = np.insert(ids.astype(np.int32), until[1:], end_id)
                lists = pa.ListArray.from_arrays(pa.array((until + np.arange(len(until))).astype(np.int32)), pa.array(closed))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, f"doc_id {kind}, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored ``(doc_id, ids)`` rows; filters on ``doc_id`` reach the stripes' metadata."""
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the stored stream of ids, with a checksum.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers), read back from the files.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            at = at.tolist()
            crc = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("file"), batch.column("n_tokens"), pa.array(crc, pa.int64())],
                ["doc_id", "file", "n_tokens", "ids_crc32"],
            )

    stored = read_token_files(spark, path)
    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.select("doc_id", F.col("_metadata.file_name").alias("file"), F.size("ids").cast("long").alias("n_tokens"), "ids").mapInArrow(
        checksums, f"doc_id {kind}, file string, n_tokens long, ids_crc32 long"
    )
    # One row for each file: files hold disjoint, ascending ranges of ids.
    sizes = stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(F.min("doc_id").alias("least"), F.sum(F.size("ids").cast("long")).alias("n"))
    ahead = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy(F.col("doc_id").asc_nulls_first(), "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
        .join(before, "file")
        .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
    )
