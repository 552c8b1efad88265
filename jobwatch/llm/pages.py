"""Main text of web pages by consensus of each host's pages.

Pages of one host mostly share a template. Every page scores its own
containers and votes for the best one's path, written as tags with their
classes and without numbers, so that it fits the host's other pages. The path
with the most votes of a host then says where the text of all its pages is.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.storage import stored

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?>(?:[^>"']|"[^"]*"|'[^']*')*)>|[^>]*(?:>|\Z))""",
    re.S | re.X,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements whose content is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "object", "canvas", "math"}
# Elements that hold other blocks and make up a path.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "th", "ul", "ol", "dl", "blockquote", "figure", "details", "center"}
# Elements that never belong to the article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "button"}
# Further elements that start a new block.
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption", "address", "caption", "summary", "thead", "tfoot", "fieldset", "legend"}
# Words in a class, id or role that mark what isn't the article.
ASIDE_WORDS = set(
    """ad ads adbox advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus discussion footer form header login masthead menu modal nav navbar navigation newsletter notice notices
    pagination popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget alert""".split()
)
# First words of names that describe a layout or a state: "has-sidebar" is no sidebar.
STATES = {"has", "no", "with", "without", "is", "not", "hide", "show"}
# Beside one of these words "header" means the article's own heading.
ARTICLE_WORDS = {"article", "post", "entry", "story", "content"}


class Block(NamedTuple):
    path: tuple[str, ...]
    """The containers around the block, outermost first."""
    text: str
    linked: int
    """How many of its characters are links."""
    named: tuple[int, ...] = ()
    """The containers around it whose names say that they lie beside the article."""


def _beside(name: str) -> bool:
    """Whether a class, id or role marks what isn't the article."""
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    if not words or words[0] in STATES:
        return False
    marks = ASIDE_WORDS.intersection(words)
    return bool(marks - {"header"} if ARTICLE_WORDS.intersection(words) else marks)


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """A path step, the tag with its classes but without numbers, and whether a name says that it lies beside the article."""
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)} if "=" in attributes else {}
    classes = sorted(c for c in (re.sub(r"[\d_-]+$", "", c) for c in found.get("class", "").split()) if c)
    return ".".join([tag, *classes]), tag not in ("html", "body") and any(_beside(name) for names in found.values() for name in names.split())


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without what marks itself as no part of the article.

    Some elements, such as menus, never are. A container with a telling name
    isn't either, unless it holds most of the page's text and its main heading:
    then it is the page's frame. Tags may be unclosed or badly nested: an end
    tag closes the innermost open container of its name and is ignored where
    there is none.
    """
    out: list[Block] = []
    stack: list[tuple[str, str, bool, int | None]] = []  # tag, path step, never of the article, number if named so
    parts: list[str] = []
    linked, in_link, hidden, at = 0, False, 0, 0
    skip_to = None
    n_named, headed = 0, set()

    def named() -> tuple[int, ...]:
        return tuple(s[3] for s in stack if s[3] is not None)

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Block(tuple(s[1] for s in stack), text, min(linked, len(text)), named()))
            parts.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        tag = m["tag"]
        if skip_to:
            if not (tag and m["end"] and tag.lower() == skip_to):
                continue
            skip_to, at = None, m.end()
            continue
        if m.start() > at and not hidden:
            parts.append(page[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not tag:
            continue
        tag = tag.lower()
        if tag in ("h1", "main") and n_named:
            headed.update(named())
        if tag in SKIPPED:
            if not m["end"] and not m["rest"].endswith("/>"):
                skip_to = tag
        elif tag in CONTAINERS or tag in ASIDE:
            close()
            in_link = False
            if m["end"]:
                place = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                if place is not None:
                    hidden -= sum(s[2] for s in stack[place:])
                    del stack[place:]
            elif not m["rest"].endswith("/>"):
                if tag in ("td", "th", "tr"):  # a new cell or row ends the open one
                    inner = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in (tag, "table")), None)
                    if inner is not None and stack[inner][0] == tag:
                        hidden -= sum(s[2] for s in stack[inner:])
                        del stack[inner:]
                step, beside = _label(tag, m["rest"])
                stack.append((tag, step, tag in ASIDE, n_named if beside else None))
                n_named += beside
                hidden += tag in ASIDE
        elif tag in BLOCKS:
            close()
        elif tag == "a":
            in_link = not m["end"]
        elif tag in ("br", "img", "wbr", "input"):
            parts.append(" ") if not hidden else None
    if at < len(page) and not hidden and not skip_to:
        parts.append(page[at:])
    close()
    return _without_named(out, headed) if n_named else out


def _without_named(found: list[Block], headed: set[int]) -> list[Block]:
    """Leaves out the blocks of named containers, but for those that frame the page; ``headed`` hold its main heading."""
    inside: defaultdict[int, int] = defaultdict(int)
    for b in found:
        for i in b.named:
            inside[i] += len(b.text) - b.linked
    total = sum(len(b.text) - b.linked for b in found)
    frames = {i for i in headed if 2 * inside[i] > total}
    return [b for b in found if frames.issuperset(b.named)]


def best_path(found: list[Block]) -> tuple[str, ...] | None:
    """The path of the container with the most text outside links; a container also gets half of what its inner ones hold."""
    scores: defaultdict[tuple[str, ...], float] = defaultdict(float)
    for b in found:
        weight = float(len(b.text) - 2 * b.linked)
        for depth in range(len(b.path), -1, -1):
            scores[b.path[:depth]] += weight
            weight /= 2
    best = max(scores, key=lambda p: (scores[p], p), default=None)
    return best if best is not None and scores[best] > 0 else None


def text_under(found: list[Block], path: tuple[str, ...]) -> str:
    return "\n".join(b.text for b in found if b.path[: len(path)] == path)


def vote(pages: DataFrame) -> DataFrame:
    """The winning path of each host, as ``(host, path)``; pages without text don't vote."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(blocks(p or "")) for p in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([None if p is None else "/".join(p) for p in paths], pa.string())], ["host", "path"])

    votes = pages.select(host(), "html").mapInArrow(candidates, "host string, path string").filter("path is not null").groupBy("host", "path").count()
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("count"), "path"))
    return votes.withColumn("place", first).filter("place = 1").select("host", "path")


def host() -> F.Column:
    """The host of ``url`` in lower case; pages without one share the empty host."""
    return F.coalesce(F.lower(F.regexp_extract(F.col("url"), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit("")).alias("host")


def main_text(pages: DataFrame) -> DataFrame:
    """The article text of each page, one block a line.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, one row for each
    row of ``pages``. A page that lacks its host's winning container gives the
    text of its own best one. Null and empty pages, and pages with nothing but
    menus and the like, give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True):
                found = blocks(page or "")
                text = text_under(found, tuple(path.split("/")) if path else ()) if path is not None else ""
                own = None if text else best_path(found)
                texts.append(text if own is None else text_under(found, own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    # Once the paths are stored, their size is known: pages are only dealt out by host where the paths are too many to send around.
    paths = stored(vote(pages), "host_paths")
    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.select("page_id", "url", "html", host())
        .join(paths, "host", "left")
        .select("page_id", "url", "html", "path")
        .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
    )
