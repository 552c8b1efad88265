"""Merges of incoming rows into the inventory tables.

Each takes the stored table and a batch whose ``seq`` column gives the order of
its rows, writes the next table to ``store`` and returns it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from jobwatch.operators.merges import insert_missing, merge_shared_columns
from jobwatch.sources.tables import TableStore

FOLDER_KEY = ["reservation_date", "folder", "scrum_team"]
FOLDER_UPDATES = ["status"]
INVENTORY_KEY = ["job_name"]
INVENTORY_UPDATES = ["json_name", "monitoring_team", "scrum_team", "responsible", "is_critical"]
TEMPORARY_KEY = ["execution_date", "job_name"]


def merge_folder_inventory(store: TableStore, stored: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """A known folder reservation takes the batch's status; others are added."""
    return store.write(merge_shared_columns(stored, batch, FOLDER_KEY, FOLDER_UPDATES, now), "folder_inventory")


def merge_job_inventory(store: TableStore, stored: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """A known job takes the batch's ownership columns; others are added."""
    return store.write(merge_shared_columns(stored, batch, INVENTORY_KEY, INVENTORY_UPDATES, now), "job_inventory")


def merge_temporary_jobs(store: TableStore, stored: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Requests that are not stored yet are added; stored ones stay as they are."""
    return store.write(insert_missing(stored, batch, TEMPORARY_KEY, now), "job_temporary")
