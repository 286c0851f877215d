"""Main text of web pages, by differencing pages that are neighbours by URL.

Pages of a host share menus, notices and footers, while their articles differ. The
pages are sorted by host and URL path; each one's lines are aligned with those of the
nearest different page by their longest common subsequence, and shared lines are deleted.
Markup settles what differencing cannot: text inside an article element stays even where
two articles share a line, and menus, adverts, forms and the like go even where their text
is unique. Names that only contain such a word, as in ``market-share``, settle nothing, so
inside an article the differencing decides about them.

Lines are compared by 64-bit hashes, so that pages are sorted and stored without their text.
The texts are made afterwards from the pages and the places of the lines to keep.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from itertools import chain, compress
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.alignment import common_places
from tillroll.llm.batches import map_rows, read_table
from tillroll.session import materialize

#: Elements whose content is no text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg"}
#: Elements that begin and end a line.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog",
    "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3",
    "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main", "nav", "ol", "p", "pre",
    "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
#: Elements without an end tag.
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
#: Elements, and names in classes, ids and roles, that mark what is not the article.
ASIDE_ELEMENTS = {"aside", "button", "dialog", "footer", "head", "menu", "nav", "select"}
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promotion related replies responses search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

# Possessive, so that each character is read once.
_TAG = re.compile(r"""(/?)([a-zA-Z][^\s/>]*+)([^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+)>""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Parts of a page: not marked, an article, no article, in a wrapper whose name says so but
#: that may still hold the article, and a part of an article whose name leaves doubt.
OPEN, ARTICLE, ASIDE, WRAPPER, DOUBT = range(5)


class Line(NamedTuple):
    text: str
    zone: int


def _zone(tag: str, attributes: str, around: int, found: bool) -> int:
    """The zone of an element inside another zone; ``found`` tells whether an article has
    begun before it."""
    if around == ASIDE or tag in ASIDE_ELEMENTS or tag == "header" and around in {OPEN, WRAPPER}:
        return ASIDE
    names = {
        name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()
    } if attributes else set()
    if tag in {"article", "main"}:
        return ASIDE if names & {"comment", "comments"} else ARTICLE
    if tag in {"html", "body"}:
        return around
    if tag == "form" or names & ASIDE_NAMES:
        return ASIDE if found else WRAPPER
    if around == ARTICLE and any(not ASIDE_NAMES.isdisjoint(re.split("[-_]+", name)) for name in names):
        return DOUBT
    return around


def page_lines(html: str) -> list[Line]:
    """The page's lines of text in order: character references decoded, white space
    turned into single spaces. Unclosed and stray tags are taken as browsers do."""
    lines: list[Line] = []
    text: list[str] = []
    zone, stack, opened = OPEN, [], Counter()
    until, found_article = "", False

    def flush() -> None:
        if text:
            if line := " ".join(unescape("".join(text)).split()):
                lines.append(Line(line, zone))
            text.clear()

    first, *rest = html.split("<")
    text.append(first)
    for part in rest:
        if until:
            if until == "-->":
                if until not in part:
                    continue
                text.append(part.partition(until)[2])
                until = ""
                continue
            if not part[:len(until)].lower() == until or part[len(until):len(until) + 1].isalnum():
                continue
            until = ""
        if part.startswith("!--"):
            if "-->" in part:
                text.append(part.partition("-->")[2])
            else:
                until = "-->"
            continue
        found = _TAG.match(part)
        if not found:
            if part[:1] in {"!", "?", "/"} or part[:1].isalpha():
                text.append(part.partition(">")[2])
            else:
                text.append("<" + part)
            continue
        end, tag = found[1], found[2].lower()
        if tag in BLOCKS:
            flush()
        elif tag in {"br", "td", "th"}:
            text.append(" ")
        if end:
            if not opened[tag]:
                text.append(part[found.end():])
                continue
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == tag:
                    if stack[at][1] != zone:
                        flush()
                    zone = stack[at][1]
                    opened.subtract(name for name, _ in stack[at:])
                    del stack[at:]
                    break
        elif tag in RAW:
            until = "/" + tag
            continue
        elif tag not in VOID:
            if tag in {"p", "li"} and stack and stack[-1][0] == tag:
                zone = stack.pop()[1]
                opened[tag] -= 1
            inner = _zone(tag, found[3], zone, found_article)
            found_article |= inner == ARTICLE
            stack.append((tag, zone))
            opened[tag] += 1
            if inner != zone:
                flush()
                zone = inner
        text.append(part[found.end():])
    flush()
    return lines


class Run(NamedTuple):
    """Neighbouring pages of one host with the same lines."""

    host: str
    outline: bytes
    pages: list[tuple]  # key and path


def outline(lines: list[Line]) -> bytes:
    """The hashes of all lines, eight bytes each, and then their zones."""
    hashes = [blake2b(line.text.encode("utf-8", "surrogatepass"), digest_size=8).digest() for line in lines]
    return b"".join(hashes) + bytes(line.zone for line in lines)


def kept_lines(page: bytes, nearest: bytes) -> bytes:
    """For each line of an outlined page, 1 if it is main text and 0 if not: lines that are
    shared with the other page go."""
    own, other = (np.frombuffer(side, "<u8", len(side) // 9).tolist() for side in (page, nearest))
    shared, zones = common_places(own, other), page[8 * len(own):]
    rest = DOUBT if ARTICLE in zones or DOUBT in zones else OPEN
    return bytes(zone == ARTICLE or at not in shared and zone == rest for at, zone in enumerate(zones))


def nearer(path: str, before: str | None, after: str | None) -> int:
    """0 or 1 for the neighbour whose path has the longer common beginning with ``path``."""
    if before is None or after is None:
        return int(before is None)
    return int(len(commonprefix([after, path])) > len(commonprefix([before, path])))


def run_lines(run: Run, before: Run | None, after: Run | None) -> Iterator[tuple]:
    """Key and kept lines of a run's pages, each compared with the nearer neighbouring run."""
    near = [other if other and other.host == run.host else None for other in (before, after)]
    paths = [other and other.pages[at][1] for other, at in zip(near, (-1, 0), strict=True)]
    kept: dict[int, bytes] = {}
    for key, path in run.pages:
        side = nearer(path, *paths)
        if side not in kept:
            kept[side] = kept_lines(run.outline, near[side].outline if near[side] else b"")
        yield key, kept[side]


def _read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[Run]:
    """Runs of sorted pages; of equal pages, which follow each other, only one is taken."""
    run = None
    for batch in batches:
        for key, host, path, lines in zip(*[batch[name] for name in ("key", "host", "path", "outline")], strict=True):
            if run and run.host == host and run.outline == lines:
                if run.pages[-1][0] != key:
                    run.pages.append((key, path))
                continue
            if run:
                yield run
            run = Run(host, lines, [(key, path)])
    if run:
        yield run


#: Kept lines of pages; pages whose run may go on in another task, with its number; and such
#: runs and those beside them, with their number, outline and outer paths.
_COMPARED = "key binary, kept binary, path string, run long, host string, outline binary, first string, last string"


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Kept lines of all pages but those of the task's first and last run."""
    start = TaskContext.get().partitionId() << 32
    names = [field.split()[0] for field in _COMPARED.split(", ")]
    before, run, done, told = None, None, [], -1

    def tell(at: int, shown: Run) -> None:
        nonlocal told
        if at > told:
            done.append((None, None, None, start + at, shown.host, shown.outline, shown.pages[0][1], shown.pages[-1][1]))
            told = at

    for at, after in enumerate(chain(_read_runs(batches), [None]), -1):
        if run:
            if after is None and before:
                tell(at - 1, before)
            if at < 2 or after is None:
                tell(at, run)
            if at == 0 or after is None:
                done += [(key, None, path, start + at, *[None] * 4) for key, path in run.pages]
            else:
                done += [(*found, *[None] * 6) for found in run_lines(run, before, after)]
        before, run = run, after
        if done and (len(done) >= 1000 or after is None):
            yield pd.DataFrame(done, columns=names)
            done.clear()


def _compare_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines of runs without what they share with the run before, and with the one after."""
    for batch in batches:
        kept = [[kept_lines(lines, other or b"") for lines, other in zip(batch["outline"], batch[side], strict=True)]
                for side in ("outline_before", "outline_after")]
        yield batch[["run", "path_before", "path_after"]].assign(kept_before=kept[0], kept_after=kept[1])


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sides = batch[["path", "path_before", "path_after", "kept_before", "kept_after"]].astype(object)
        sides = sides.where(sides.notna(), None)
        kept = [row[3 + nearer(*row[:3])] for row in sides.itertuples(index=False, name=None)]
        yield batch[["key"]].assign(kept=kept)


def _outlines(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.drop(columns="html").assign(outline=[outline(page_lines(html or "")) for html in batch["html"]])


def _texts(batch: pd.DataFrame) -> pd.DataFrame:
    texts = ["\n".join(line.text for line in compress(page_lines(html or ""), kept))
             for html, kept in zip(batch["html"], batch["kept"], strict=True)]
    return batch[["page_id", "url"]].assign(text=texts)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text and its number of characters for every page.

    Needs ``page_id``, ``url`` and ``html``; other columns are not read. A null or
    empty page has empty text. Pages without a URL count as one host. A host of any size is
    shared out among tasks in the order of its paths. The first and last pages of each task
    are compared afterwards, with the nearest different pages of the tasks beside it. A page
    that is alone on its host, or whose whole host has the same lines, is judged by its
    markup only. Repeated rows stay; an empty table gives an empty result.
    """
    address = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    # Equal rows have equal keys, and equal texts.
    row = F.to_json(F.struct("page_id", "url", "html"))
    keyed = pages.select("page_id", "url", "html", F.substring(F.unhex(F.sha2(row, 256)), 1, 16).alias("key"))
    named = keyed.select(
        "key", "page_id", "html", F.lower(F.regexp_extract(address, "^[^/?#]*", 0)).alias("host"),
        F.regexp_extract(address, "^[^/?#]*([^?#]*)", 1).alias("path"))
    outlined = materialize(map_rows(
        named, ["key", "page_id", "host", "path", "html"],
        "key binary, page_id long, host string, path string, outline binary", _outlines), "pages", compression="zstd")
    found = materialize(
        outlined.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "key")
        .select("key", "host", "path", "outline").mapInPandas(_compare, _COMPARED), "pages", compression="zstd")

    # Four rows for each task at most. A run is compared with the last one before it, and the
    # first one after it, that has other lines.
    runs = found.where("outline is not null").select("run", "host", "outline", "first", "last")
    order = Window.partitionBy("host").orderBy("run")
    ends = F.when(F.col("outline") != F.lead("outline").over(order), F.struct("outline", F.col("last").alias("path")))
    begins = F.when(F.col("outline") != F.lag("outline").over(order), F.struct("outline", F.col("first").alias("path")))
    sides = runs.withColumn("ends", ends).withColumn("begins", begins).select(
        "run", "outline",
        F.last("ends", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first("begins", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    open_pages = found.where("kept is null and outline is null").select("key", "path", "run")
    edges = sides.join(open_pages.select("run").distinct(), "run", "left_semi").select(
        "run", "outline", F.col("before.outline").alias("outline_before"), F.col("after.outline").alias("outline_after"),
        F.col("before.path").alias("path_before"), F.col("after.path").alias("path_after")) \
        .mapInPandas(_compare_edges, "run long, path_before string, path_after string, kept_before binary, kept_after binary")
    rest = open_pages.join(edges, "run").mapInPandas(_choose, "key binary, kept binary")
    kept = found.where("kept is not null").select("key", "kept").unionByName(rest)
    # A merge join, so that the kept lines of many pages are never sent to every task.
    return map_rows(
        keyed.join(kept.hint("merge"), "key"), ["page_id", "url", "html", "kept"],
        "page_id long, url string, text string", _texts).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))
