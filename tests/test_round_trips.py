"""Round trips: rows rendered into a listing page or an export parse back unchanged."""

from __future__ import annotations

import html
from xml.sax.saxutils import quoteattr

from hypothesis import given, settings
from hypothesis import strategies as st

from jobwatch.sources.documents import listing_rows, parse_document

# Cell and attribute texts: printable text with markup characters, accents and padding.
TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Cn", "Co"), blacklist_characters="\r"), max_size=12)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(TEXT, min_size=0, max_size=6), max_size=8))
def test_listing_round_trip(rows):
    body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in row) + "</tr>" for row in rows)
    page = f'<html><body><table class="x"><tr><td>no</td></tr></table><table class="a tablesorter b"><thead><tr><th>h</th></tr></thead><tbody>{body}</tbody></table></body></html>'
    assert listing_rows(page) == [[], *rows]


ATTRS = ["JOBNAME", "PARENT_FOLDER", "APPLICATION", "SUB_APPLICATION", "RUN_AS", "NODEID", "MAXWAIT", "CMDLINE"]
XML_TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Cn", "Co"), blacklist_characters="\r\t\n"), max_size=10)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.fixed_dictionaries({"JOBNAME": XML_TEXT}, optional={a: XML_TEXT for a in ATTRS[1:]}), min_size=1, max_size=5))
def test_export_round_trip(jobs):
    body = "".join("<JOB " + " ".join(f"{k}={quoteattr(v)}" for k, v in job.items()) + "/>" for job in jobs)
    rows = parse_document("f.xml", f"<DEFTABLE><FOLDER>{body}</FOLDER></DEFTABLE>")
    assert [r[5:13] for r in rows] == [tuple(job.get(a) for a in ATTRS) for job in jobs]
