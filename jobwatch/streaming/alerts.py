"""Per-key state of the failure-alert stream, run inside Spark tasks.

This module imports nothing from the rest of the package and travels to the
executors by value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle

ALERT_SCHEMA = "job_name string, order_id string, order_date string, start_time string, first_seen timestamp_ntz, feed string"
ALERT_STATE_SCHEMA = "emitted boolean"
STUCK_SCHEMA = (
    "job_name string, order_id string, order_date string, start_time string, "
    "first_seen timestamp_ntz, running_minutes decimal(17,2), job_median decimal(17,2)"
)


def _first_listing(rows: Iterator[pd.DataFrame], state, columns: dict[str, str]) -> Iterator[pd.DataFrame]:
    """Emits the earliest listing of a run once, with its columns renamed; later
    listings emit nothing, across batches and restarts."""
    if state.exists:
        return
    pdf = pd.concat(list(rows), ignore_index=True)
    if pdf.empty:
        return
    first = pdf.sort_values(["fetched_at", "page_id", "row_pos"], kind="mergesort").iloc[0]
    state.update((True,))
    run = ["job_name", "order_id", "order_date", "start_time"]
    yield pd.DataFrame({**{c: [first[c]] for c in run}, **{new: [first[old]] for old, new in columns.items()}})


def first_failure(key, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """One alert for a run, from the first page that lists it as failed."""
    yield from _first_listing(rows, state, {"fetched_at": "first_seen", "feed": "feed"})


def first_stuck(key, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """One alert for a run, from the first page that lists it as stuck."""
    yield from _first_listing(rows, state, {"fetched_at": "first_seen", "running_minutes": "running_minutes", "job_median": "job_median"})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
