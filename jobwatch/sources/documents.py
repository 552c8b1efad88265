"""Per-document parsing helpers that run inside Spark tasks.

This module imports nothing from the rest of the package, and it is
registered with cloudpickle to travel by value, so executors need no copy of
the package to run it. Each helper handles one document at a time; Spark
distributes the documents.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle

# JOB attributes and the job table columns they fill, in table order.
JOB_ATTRIBUTES = [
    ("JOBNAME", "job_name"),
    ("PARENT_FOLDER", "folder"),
    ("APPLICATION", "application"),
    ("SUB_APPLICATION", "sub_application"),
    ("RUN_AS", "run_as"),
    ("NODEID", "node_id"),
    ("MAXWAIT", "max_wait"),
    ("CMDLINE", "cmd_line"),
]

# Parameter elements: tag -> (param_type, attributes giving name and value parts).
PARAM_ELEMENTS = {
    "VARIABLE": ("Variable", ("NAME", "VALUE")),
    "INCOND": ("Incondition", ("NAME", "ODATE", "AND_OR")),
    "OUTCOND": ("Outcondition", ("NAME", "ODATE", "SIGN")),
}

REJECT_MALFORMED = "malformed"
REJECT_MISSING_JOBNAME = "missing_jobname"

PARSED_SCHEMA = (
    "kind string, path string, job_position int, position int, param_type string, "
    "a1 string, a2 string, a3 string, a4 string, a5 string, a6 string, a7 string, a8 string, "
    "reason string"
)

ROWS_AT_ONCE = 5_000
"""Parsed rows are handed on in frames of about this size, so memory doesn't follow the size of a batch of documents."""

LISTING_CLASS = "tablesorter"
EXTRACTED_SCHEMA = "page_id long, feed string, fetched_at timestamp_ntz, row_pos int, cells array<string>, has_table boolean"


def parse_document(path: str, content: str) -> list[tuple]:
    """Raw rows of one export file; absent attributes are None."""
    try:
        root = ET.fromstring(content)
    except ET.ParseError:
        return [("reject", path, None, None, None, *([None] * 8), REJECT_MALFORMED)]
    jobs = list(root.iter("JOB"))
    if any(j.get("JOBNAME") is None for j in jobs):
        return [("reject", path, None, None, None, *([None] * 8), REJECT_MISSING_JOBNAME)]
    rows = []
    for jpos, job in enumerate(jobs, start=1):
        rows.append(("job", path, jpos, jpos, None, *[job.get(a) for a, _ in JOB_ATTRIBUTES], None))
        ppos = 0
        for el in job.iter():
            spec = PARAM_ELEMENTS.get(el.tag)
            if el is job or spec is None:
                continue
            ppos += 1
            ptype, attrs = spec
            values = [el.get(a) for a in attrs] + [None] * (8 - len(attrs) - 1)
            rows.append(("param", path, jpos, ppos, ptype, job.get("JOBNAME"), *values, None))
    return rows


def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.split(" ")[0] for f in PARSED_SCHEMA.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=cols)
        return out.astype({"job_position": "Int32", "position": "Int32"})

    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            out.extend(parse_document(path, content))
            if len(out) >= ROWS_AT_ONCE:
                yield frame(out)
                out = []
        yield frame(out)


class _ListingParser(HTMLParser):
    """Collects the td texts of each tr of the first listing table.

    Omitted end tags are closed implicitly: a new cell closes the open cell,
    a new row closes the open row, and the table's end closes both. Rows of
    tables nested inside the listing are not its rows.
    """

    def __init__(self, css_class: str):
        super().__init__(convert_charrefs=True)
        self.css_class = css_class
        self.found = False
        self.done = False
        self.depth = 0  # table nesting depth inside the listing
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell))
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            if not self.found:
                classes = (dict(attrs).get("class") or "").split()
                if self.css_class in classes:
                    self.found = True
                    self.depth = 1
                return
            self.depth += 1
            return
        if not self.found or self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self.row = []
        elif tag == "td":
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
        elif tag == "th":
            self._close_cell()

    def handle_endtag(self, tag):
        if self.done or not self.found:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag == "td":
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.found and not self.done and self.cell is not None:
            self.cell.append(data)


def listing_rows(html: str, css_class: str = LISTING_CLASS) -> list[list[str]] | None:
    """Cell texts per row of the page's listing, or None without a listing."""
    p = _ListingParser(css_class)
    p.feed(html or "")
    p.close()
    if not p.found:
        return None
    if not p.done:
        p._close_row()
    return p.rows


def extract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "feed", "fetched_at", "row_pos", "cells", "has_table"])
        out["fetched_at"] = pd.to_datetime(out["fetched_at"])
        return out.astype({"row_pos": "Int32", "page_id": "int64"})

    for pdf in batches:
        out = []
        for page_id, feed, fetched_at, html in zip(pdf["page_id"], pdf["feed"], pdf["fetched_at"], pdf["html"]):
            rows = listing_rows(html)
            if rows is None:
                out.append((page_id, feed, fetched_at, None, None, False))
            else:
                out.extend((page_id, feed, fetched_at, pos, cells, True) for pos, cells in enumerate(rows, start=1))
            if len(out) >= ROWS_AT_ONCE:
                yield frame(out)
                out = []
        yield frame(out)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
