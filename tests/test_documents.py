"""Extraction of landed XML exports and HTML listing pages."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from jobwatch.sources import feeds as FD
from jobwatch.sources.documents import ROWS_AT_ONCE, extract_batches, listing_rows, parse_document

# Made-up export and listing pages for the tests.
EXPORT = """<?xml version="1.0" encoding="utf-8"?>
<EXPORT><FOLDER>
  <JOB JOBNAME="LOAD01" PARENT_FOLDER="F-DIA01" APPLICATION="SALES" SUB_APPLICATION="RAW"
       RUN_AS="svc" NODEID="n1" MAXWAIT="3" CMDLINE="copy --transferId abc123 &amp;&amp; echo &quot;ok&quot;">
    <VARIABLE NAME="P1" VALUE="run -jn abcd-pe-load-01 -o 20240115"/>
    <OUTCOND NAME="LOAD01-TO-LOAD02" ODATE="ODAT" SIGN="+"/>
  </JOB>
  <JOB JOBNAME="LOAD02" MAXWAIT="" SUB_APPLICATION="">
    <INCOND NAME="LOAD01-TO-LOAD02" ODATE="ODAT" AND_OR="A"/>
    <INCOND NAME="OTHER-TO-LOAD02"/>
    <VARIABLE VALUE="v2"/>
  </JOB>
</FOLDER></EXPORT>"""


def _files(spark, rows):
    return spark.createDataFrame(
        [(p, c, dt.datetime(2026, 12, 31, 6)) for p, c in rows], "path string, content string, landed_at timestamp_ntz"
    )


def test_parse_document_raw_rows():
    rows = parse_document("a.xml", EXPORT)
    jobs = [r for r in rows if r[0] == "job"]
    params = [r for r in rows if r[0] == "param"]
    assert [r[5] for r in jobs] == ["LOAD01", "LOAD02"]
    assert jobs[0][12] == 'copy --transferId abc123 && echo "ok"'
    assert jobs[1][11] == "" and jobs[1][6] is None  # empty MAXWAIT present, PARENT_FOLDER absent
    assert [(r[3], r[4]) for r in params] == [(1, "Variable"), (2, "Outcondition"), (1, "Incondition"), (2, "Incondition"), (3, "Variable")]


def test_parse_document_rejects():
    assert parse_document("b.xml", "<A><JOB JOBNAME='x'>")[0][-1] == "malformed"
    assert parse_document("c.xml", "<A><JOB JOBNAME='x'/><JOB/></A>")[0][-1] == "missing_jobname"


PAGE = """<html><body>
<table class="resumen"><tr><td>Total</td><td>3</td></tr></table>
<table class="grid tablesorter" id="grid">
<thead><tr><th>No</th><th>Job</th></tr></thead>
<tbody>
<tr><td>1</td><td>  JOB1 \n</td><td>F&amp;1</td></tr>
<tr><td>2<td><span class="st">JOB2</span> x</td></tr>
<tr><td>3</td>
</tbody></table>
<table class="tablesorter"><tr><td>ignored</td></tr></table>
</body></html>"""


def test_listing_rows():
    assert listing_rows(PAGE) == [[], ["1", "  JOB1 \n", "F&1"], ["2", "JOB2 x"], ["3"]]
    assert listing_rows("<html><p>Sesión expirada</p></html>") is None
    assert listing_rows('<table class="tablesorters"><tr><td>1</td></tr></table>') is None
    nested = '<table class="tablesorter"><tr><td>a<table><tr><td>b</td></tr></table></td></tr></table>'
    assert listing_rows(nested) == [["ab"]]


def test_feed_readers_and_rejects(spark):
    t = dt.datetime(2026, 12, 31, 20)
    wide = "<table class='tablesorter'><tr>" + "<td>c</td>" * 12 + "</tr></table>"
    active = (
        "<table class='tablesorter'><tr><th>h</th></tr>"
        "<tr><td>0001</td><td>J1</td><td>F</td><td>A</td><td>S</td><td>261231</td><td>20261231010000</td></tr></table>"
    )
    pages = spark.createDataFrame(
        [(1, "active", "u", t, active), (2, "active", "u", t, wide), (3, "blacklist", "u", t, "<p>login</p>"),
         (4, "blacklist", "u", t, PAGE)],
        "page_id long, feed string, url string, fetched_at timestamp_ntz, html string",
    )
    parsed = FD.parse_pages(pages)
    rows = FD.extract_feed_tables(parsed)
    got = FD.read_active_feed(rows).orderBy("page_id", "row_pos").collect()
    assert [(r.row_pos, r.job_name, r.order_date, r.end_time) for r in got] == [
        (1, None, None, None), (2, "J1", "20261231", None)
    ]
    rejects = sorted(tuple(r) for r in FD.feed_page_rejects(parsed).collect())
    assert rejects == [(2, "active", 1, "too_many_cells"), (3, "blacklist", None, "no_table")]
    black = FD.read_blacklist_feed(rows).orderBy("row_pos").collect()
    assert [(r.row_no, r.job_name, r.folder) for r in black] == [("1", "  JOB1 \n", "F&1"), ("2", "JOB2 x", None), ("3", None, None)]


def test_parsed_rows_are_handed_on_in_small_frames():
    # Made-up pages of 400 rows each.
    page = "<table class=tablesorter>" + "<tr><td>a<td>b" * 400 + "</table>"
    pages = pd.DataFrame({"page_id": range(100), "feed": "history", "fetched_at": pd.Timestamp("2026-12-01"), "html": page})
    frames = list(extract_batches(iter([pages])))
    assert max(map(len, frames)) < ROWS_AT_ONCE + 400
    rows = pd.concat(frames)
    assert list(zip(rows.page_id, rows.row_pos)) == [(i, n) for i in range(100) for n in range(1, 401)]
