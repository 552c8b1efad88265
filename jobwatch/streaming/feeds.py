"""Structured Streaming over landed feed pages.

Pages arrive as files in a landing folder and are read with the file
source; each micro-batch applies its pages, in (fetched_at, page_id) order,
to the run tables left by the previous micro-batch.

Restarts. The stream checkpoint records which files each micro-batch took.
Every micro-batch writes its tables to a folder of its own (``v=<batch id>``)
and then appends one row to a small commit log; a micro-batch reads the
newest committed version before it. A micro-batch that is run again after a
stop therefore starts from the same input and writes the same output, and a
page delivered twice is applied once: applied page ids are kept in a log and
skipped.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from jobwatch.functions import columns as C
from jobwatch.operators.runs import RUN_COLUMNS
from jobwatch.session import shared_dir
from jobwatch.sources import feeds
from jobwatch.sources.tables import is_written
from jobwatch.streaming.alerts import ALERT_SCHEMA, ALERT_STATE_SCHEMA, STUCK_SCHEMA, first_failure, first_stuck

PAGE_SCHEMA = "page_id bigint, feed string, url string, fetched_at timestamp_ntz, html string"
PAGE_ORDER = ["fetched_at", "page_id"]
STATE_VERSION = 3
"""Raise it when streams can't go on from the state and tables that earlier code wrote."""

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_FOR_PYTHON = 64
"""Pages, or runs with their state, that a stream's Python task holds at once. A page can have over 100 KB."""


def landing_glob(path: str) -> str:
    """A glob naming exactly ``path``, so a single landed file can be streamed too."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def state_dir(spark: SparkSession, name: str, *inputs: str) -> str:
    """A stable folder for a stream's checkpoint and tables, per set of inputs
    and ``STATE_VERSION``; a restart with the same inputs resumes."""
    digest = hashlib.sha1("|".join([str(STATE_VERSION), *inputs]).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/jobwatch/streams/{name}-{digest}"


def page_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_glob(landing))


def _run_stream(spark: SparkSession, writer: DataStreamWriter, root: str) -> None:
    """Runs a stream to the end of the available files.

    A query keeps the settings that the session has when it starts. So the
    limit on the rows that Python gets at a time is lowered for the start alone.
    """
    before = spark.conf.get(BATCH_ROWS_KEY)
    if not 0 < int(before) <= ROWS_FOR_PYTHON:
        spark.conf.set(BATCH_ROWS_KEY, str(ROWS_FOR_PYTHON))
    try:
        query = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(BATCH_ROWS_KEY, before)
    query.awaitTermination()


@dataclass
class VersionedTables:
    """Per-micro-batch versions of a set of tables with a commit log."""

    spark: SparkSession
    root: str
    base: dict[str, DataFrame]
    schemas: dict[str, object]

    def _commits(self) -> DataFrame | None:
        path = f"{self.root}/commits"
        return self.spark.read.schema("batch_id long").parquet(path) if is_written(self.spark, path) else None

    def last_before(self, batch_id: int) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        return commits.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def read(self, name: str, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            if name not in self.base:
                raise LookupError(f"{name} has no committed version yet")
            return self.base[name]
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.root}/{name}/v={batch_id}")

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/v={batch_id}")

    def commit(self, batch_id: int) -> None:
        self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("append").parquet(
            f"{self.root}/commits"
        )

    def applied_pages(self, batch_id: int) -> DataFrame | None:
        if self._commits() is None:
            return None
        log = (
            self.spark.read.schema("page_id long, batch_id long")
            .option("recursiveFileLookup", "true")
            .parquet(f"{self.root}/applied")
        )
        return log.where(F.col("batch_id") < batch_id).select("page_id")

    def log_pages(self, pages: DataFrame, batch_id: int) -> None:
        pages.select("page_id").distinct().withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{self.root}/applied/batch_{batch_id}")

    def latest(self, name: str) -> DataFrame:
        commits = self._commits()
        last = None if commits is None else commits.agg(F.max("batch_id")).first()[0]
        return self.read(name, last)


def _fresh_pages(pages: DataFrame, tables: VersionedTables, batch_id: int) -> DataFrame:
    """The micro-batch's pages less those already applied, each page once."""
    pages = pages.dropDuplicates(["page_id"])
    seen = tables.applied_pages(batch_id)
    if seen is not None:
        pages = pages.join(seen, "page_id", "left_anti")
    return pages


def run_table_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    base: dict[str, DataFrame],
    apply_batch: Callable[[DataFrame, dict[str, DataFrame]], dict[str, DataFrame]],
    max_files: int | None = None,
    derive: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
    first: Callable[[DataFrame, int], None] | None = None,
) -> VersionedTables:
    """Runs a page stream to the end of the available files, applying
    ``apply_batch(parsed_pages, current_tables) -> next_tables`` per
    micro-batch, where ``parsed_pages`` is the micro-batch's pages parsed by
    ``jobwatch.sources.feeds.parse_pages``.
    ``derive(written_tables) -> tables`` adds tables computed from the
    micro-batch's written tables, such as a report kept current.
    ``first(parsed_pages, batch_id)`` runs before both and may keep tables of
    its own; it must allow for being called again for the same micro-batch."""
    schemas = {k: v.schema for k, v in base.items()}
    if derive is not None:
        schemas.update({k: v.schema for k, v in derive(base).items()})
    tables = VersionedTables(spark, root, base, schemas)

    def each_batch(pages: DataFrame, batch_id: int) -> None:
        previous = tables.last_before(batch_id)
        current = {name: tables.read(name, previous) for name in base}
        fresh = _fresh_pages(pages, tables, batch_id)
        # Parse the micro-batch's pages once; every table of the batch reads the staged rows.
        staged = feeds.parse_pages(fresh)
        tables.write("_parsed_pages", staged, batch_id)
        parsed = spark.read.schema(staged.schema).parquet(f"{root}/_parsed_pages/v={batch_id}")
        if first is not None:
            first(parsed, batch_id)
        nxt = apply_batch(parsed, current)
        for name, df in nxt.items():
            tables.write(name, df, batch_id)
        if derive is not None:
            written = {name: tables.read(name, batch_id) for name in base}
            for name, df in derive(written).items():
                tables.write(name, df, batch_id)
        tables.log_pages(fresh, batch_id)
        tables.commit(batch_id)

    _run_stream(spark, page_stream(spark, landing, max_files).writeStream.foreachBatch(each_batch), root)
    return tables


def history_table(spark: SparkSession, root: str, base: DataFrame):
    """The month-partitioned run history under ``root``, made from ``base`` at first."""
    from jobwatch.operators.partitioned import MonthPartitionedTable
    from jobwatch.operators.runs import RUN_KEY

    table = MonthPartitionedTable(spark, root, base.select(*RUN_COLUMNS).schema, RUN_KEY)
    if not table.exists():
        table.create(base)
    return table


def apply_history_pages(table, parsed: DataFrame, catalog: DataFrame, now: dt.datetime, batch_id: int) -> None:
    """Brings the history pages of a micro-batch into the months they touch."""
    from jobwatch.plans import monitoring

    listing = feeds.read_history_feed(feeds.extract_feed_tables(parsed.where(F.col("feed") == "history")))
    table.upsert(monitoring.history_runs_batch(listing, catalog, now), now, f"b{batch_id}")


def run_history_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    base: DataFrame,
    catalog: DataFrame,
    now: dt.datetime,
    max_files: int | None = None,
) -> DataFrame:
    """History pages applied as they land to a month-partitioned run table.

    The table is created once from ``base``; each micro-batch rewrites only
    the start months its rows touch, so a day's pages cost a day's months
    however long the history grows. Applied page ids are logged, so a page
    landed twice is applied once, and a replayed micro-batch re-applies an
    idempotent upsert.
    """
    table = history_table(spark, root, base)
    log = VersionedTables(spark, root, {}, {})

    def each_batch(pages: DataFrame, batch_id: int) -> None:
        fresh = _fresh_pages(pages.where(F.col("feed") == "history"), log, batch_id)
        staged = feeds.parse_pages(fresh)
        staged.write.mode("overwrite").parquet(f"{root}/_parsed_pages/v={batch_id}")
        parsed = spark.read.schema(staged.schema).parquet(f"{root}/_parsed_pages/v={batch_id}")
        feeds.feed_page_rejects(parsed).write.mode("overwrite").parquet(f"{root}/history_page_rejects/v={batch_id}")
        apply_history_pages(table, parsed, catalog, now, batch_id)
        log.log_pages(fresh, batch_id)
        log.commit(batch_id)

    _run_stream(spark, page_stream(spark, landing, max_files).writeStream.foreachBatch(each_batch), root)
    return table.rows()


def history_pages_applier(catalog: DataFrame, now: dt.datetime):
    from jobwatch.plans import monitoring

    def apply(parsed_pages: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
        parsed = parsed_pages.where(F.col("feed") == "history")
        rows = feeds.extract_feed_tables(parsed)
        return {
            "run_history": monitoring.ingest_history_runs(feeds.read_history_feed(rows), current["run_history"], catalog, now),
            "history_page_rejects": feeds.feed_page_rejects(parsed),
        }

    return apply


def active_pages_applier(catalog: DataFrame, now: dt.datetime):
    from jobwatch.plans import monitoring

    def apply(parsed_pages: DataFrame, current: dict[str, DataFrame]) -> dict[str, DataFrame]:
        parsed = parsed_pages.where(F.col("feed") == "active")
        rows = feeds.extract_feed_tables(parsed)
        return {
            "active_runs": monitoring.active_fold(current["active_runs"], feeds.read_active_feed(rows), catalog, now),
            "active_page_rejects": feeds.feed_page_rejects(parsed),
        }

    return apply


def listed_runs(pages: DataFrame) -> DataFrame:
    """Run listings of both feeds with their page order. Each page is parsed once, for its own feed."""
    active_rows, history_rows = (feeds.extract_feed_tables(feeds.parse_pages(pages, feed)) for feed in ("active", "history"))
    cols = ["job_name", "order_id", "order_date", "start_time", "execution_status", "fetched_at", "page_id", "row_pos"]
    active = feeds.read_active_feed(active_rows).withColumn("feed", F.lit("active")).select(*cols, "feed")
    history = (
        feeds.read_history_feed(history_rows)
        .withColumn("start_time", C.compact_timestamp("start_time"))
        .withColumn("feed", F.lit("history"))
        .select(*cols, "feed")
    )
    return active.unionByName(history).where(F.col("job_name").isNotNull())


def failed_listings(pages: DataFrame) -> DataFrame:
    """Listings of failed runs."""
    return listed_runs(pages).where(F.coalesce(C.is_failed("execution_status"), F.lit(False)))


STUCK_FACTOR = 3
LEAST_STUCK_MINUTES = 1


def stuck_listings(pages: DataFrame, medians: DataFrame) -> DataFrame:
    """Listings of runs that were still executing after more than a minute and
    three times their job's median duration. Jobs without a median have none."""
    running = F.timestamp_diff("MICROSECOND", C.clock_time(C.clock_seconds("start_time")), F.col("fetched_at")).cast("decimal(20,0)")
    listed = listed_runs(pages).withColumn("job_name", F.btrim("job_name", F.lit(" \t\r\n")))
    executing = listed.where(F.lower("execution_status") == "executing").withColumn("running", running).join(medians, "job_name")
    minute = F.lit(60_000_000).cast("decimal(10,0)")
    return executing.where(
        (F.col("running") > minute * LEAST_STUCK_MINUTES) & (F.col("running") > F.col("job_median") * minute * STUCK_FACTOR)
    ).withColumn("running_minutes", F.round(F.col("running") / minute, 2).cast("decimal(17,2)"))


def _alert_stream(listings: DataFrame, root: str, first: Callable, schema: str) -> DataFrame:
    """Writes what ``first`` emits for each run and returns all alerts so far.

    Emitted keys live in the stream's state store and alerts go to a file
    sink, both under the checkpoint, so a restart neither repeats nor loses
    an alert.
    """
    alerts = listings.groupBy("job_name", "order_id", "order_date", "start_time").applyInPandasWithState(
        first, schema, ALERT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    spark = listings.sparkSession
    _run_stream(spark, alerts.writeStream.format("parquet").option("path", f"{root}/alerts").outputMode("append"), root)
    return spark.read.schema(schema).parquet(f"{root}/alerts")


def run_alert_stream(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """One alert per failed run, from the first page that lists it as failed."""
    return _alert_stream(failed_listings(page_stream(spark, landing, max_files)), root, first_failure, ALERT_SCHEMA)


def run_stuck_stream(spark: SparkSession, landing: str, root: str, medians: DataFrame, max_files: int | None = None) -> DataFrame:
    """One alert per stuck run. The medians are computed once and kept with the stream."""
    path = f"{root}/medians"
    if not is_written(spark, path):
        medians.write.parquet(path)
    known = spark.read.schema(medians.schema).parquet(path)
    return _alert_stream(stuck_listings(page_stream(spark, landing, max_files), known), root, first_stuck, STUCK_SCHEMA)
