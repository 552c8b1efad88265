"""Landed HTML pages of the scheduler's three listings.

A page holds a listing table whose class list contains ``tablesorter``. A
small per-page helper (``mapInPandas`` over the standard library's
``html.parser``) turns each page into rows of cell texts; the feed readers
are then projections of those cell arrays. Pages without a listing and rows
wider than their feed allows are quarantined as rejects instead of failing
the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import columns as C
from jobwatch.sources.documents import EXTRACTED_SCHEMA, extract_batches

# Cells per listing row of each feed, in order.
ACTIVE_CELLS = [
    "order_id", "job_name", "folder", "application", "sub_application", "order_date",
    "start_time", "end_time", "host", "run_as", "execution_status",
]
HISTORY_WIDTH = 15
HISTORY_PLACES = {
    "job_name": 1, "folder": 2, "application": 3, "sub_application": 4, "run_as": 5, "order_id": 6,
    "order_date": 7, "start_time": 8, "end_time": 9, "execution_status": 12, "host": 13,
}
"""Where a history row holds the cells that are read, counted from 0."""

BLACKLIST_CELLS = ["row_no", "job_name", "folder", "register_date", "comment"]
FEED_WIDTH = {"active": len(ACTIVE_CELLS), "history": HISTORY_WIDTH, "blacklist": len(BLACKLIST_CELLS)}

REJECT_NO_TABLE = "no_table"
REJECT_TOO_MANY_CELLS = "too_many_cells"


def spread_documents(docs: DataFrame) -> DataFrame:
    """Spreads documents over all task slots before a per-document parse.

    Landed documents often sit in a few large files, which would otherwise
    give one parsing task per file; parsing costs far more than moving the
    bytes once. The scan's tasks follow the bytes of the files, so with more
    data each parsing task still gets about a quarter of one's share.
    """
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    return docs.repartition(tasks if docs.isStreaming else max(tasks, 4 * docs.rdd.getNumPartitions()))


def parse_pages(pages: DataFrame, feed: str | None = None) -> DataFrame:
    """One parse per page: listing rows, plus one marker row per page without a listing.

    With ``feed``, only that feed's pages are read and parsed."""
    if feed is not None:
        pages = pages.where(F.col("feed") == feed)
    docs = spread_documents(pages.select("page_id", "feed", "fetched_at", "html"))
    return docs.mapInPandas(extract_batches, EXTRACTED_SCHEMA)


def extract_feed_tables(parsed: DataFrame) -> DataFrame:
    """Rows of cell texts of each page's listing, in document order."""
    return parsed.where(F.col("has_table")).select("page_id", "feed", "fetched_at", "row_pos", "cells")


def feed_page_rejects(parsed: DataFrame, widths: dict[str, int] = FEED_WIDTH) -> DataFrame:
    """Pages without a listing, and listing rows wider than their feed allows."""
    no_table = parsed.where(~F.col("has_table")).select(
        "page_id", "feed", F.lit(None).cast("int").alias("row_pos"), F.lit(REJECT_NO_TABLE).alias("reason")
    )
    limit = F.lit(None).cast("int")
    for feed, width in widths.items():
        limit = F.when(F.col("feed") == feed, F.lit(width)).otherwise(limit)
    wide = parsed.where(F.col("has_table") & (F.size("cells") > limit)).select(
        "page_id", "feed", "row_pos", F.lit(REJECT_TOO_MANY_CELLS).alias("reason")
    )
    return no_table.unionByName(wide)


def _cells(names: list[str]) -> list:
    return [F.get("cells", i).alias(n) for i, n in enumerate(names)]


def _listing(rows: DataFrame, feed: str) -> DataFrame:
    return rows.where((F.col("feed") == feed) & (F.size("cells") <= FEED_WIDTH[feed]))


def read_active_feed(rows: DataFrame) -> DataFrame:
    """Active-feed rows with named columns; order_date gets its century."""
    df = _listing(rows, "active").select("page_id", "fetched_at", "row_pos", *_cells(ACTIVE_CELLS))
    return df.withColumn("order_date", C.expand_order_date("order_date"))


def read_history_feed(rows: DataFrame, application: str | None = None, start=None, end=None) -> DataFrame:
    """History-feed rows; optionally for applications containing ``application``
    and start days (first 10 characters, yyyy-MM-dd) from ``start`` to ``end``."""
    cells = [F.get("cells", F.lit(place)).alias(name) for name, place in HISTORY_PLACES.items()]
    df = _listing(rows, "history").select("page_id", "fetched_at", "row_pos", *cells)
    if application:
        df = df.where(F.col("application").contains(application))
    if start is not None or end is not None:
        day = F.try_to_date(F.substring("start_time", 1, 10), "yyyy-MM-dd")
        cond = day.isNotNull()
        if start is not None:
            cond = cond & (day >= F.lit(start))
        if end is not None:
            cond = cond & (day <= F.lit(end))
        df = df.where(cond)
    return df


def read_blacklist_feed(rows: DataFrame) -> DataFrame:
    """Blacklist rows with at least one cell."""
    return (
        _listing(rows, "blacklist")
        .where(F.size("cells") >= 1)
        .select("page_id", "fetched_at", "row_pos", *_cells(BLACKLIST_CELLS))
    )
