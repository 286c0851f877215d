"""Tables extracted from paged documents (such as a card statement).

Many documents are read in parallel: ``binaryFile`` gives one row per
document, a decoder turns each document into pages of header-named cells
inside ``mapInPandas`` on the executors, and Spark stacks the pages by
column name. Page numbers run on across documents in path order, and each
row gets its zero-based position in page-then-line order.

The decoder is an argument. The default reads text documents whose pages are
separated by form feeds and hold whitespace-aligned columns under a header
line. A PDF decoder can be passed in the same way (it must return the same
page structure); none ships here because no PDF library is installed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import position_index
from tillroll.session import materialize

# One page: a list of rows, each a mapping from header name to cell text
# (None for a blank cell).
Page = list[dict[str, str | None]]
Decoder = Callable[[bytes], Iterable[Page]]

PAGE_BREAK = "\f"

_DECODED = "path string, doc_page int, line int, cells map<string,string>"


def _column_spans(header: str) -> list[tuple[str, int, int | None]]:
    """Names in a header line and the character span each column covers.

    Names are separated by two or more spaces (a name may hold single
    spaces). A column starts where its name starts and ends where the next
    name starts.
    """
    found = [(m.group(0), m.start()) for m in re.finditer(r"\S+(?: \S+)*", header)]
    return [(name, start, found[k + 1][1] if k + 1 < len(found) else None)
            for k, (name, start) in enumerate(found)]


def fixed_width_text_pages(content: bytes, encoding: str = "utf-8") -> Iterator[Page]:
    """Decode a text document: pages split by form feeds, every line ended by a line
    break. The first line of a page is its header and cells sit under its names.
    Blank cells are None, also where a whole line is blank; spaces inside a cell
    are kept. Text under a blank header has no name, so it fails."""
    text = content.decode(encoding)
    for raw_page in text.split(PAGE_BREAK):
        lines = raw_page.removesuffix("\n").split("\n")
        spans = _column_spans(lines[0])
        if not spans and any(line.strip() for line in lines):
            raise ValueError("a page has text under a blank header")
        rows = []
        for line in lines[1:]:
            row = {}
            for name, start, end in spans:
                cell = line[start:end].strip() if end is not None else line[start:].strip()
                row[name] = cell if cell else None
            rows.append(row)
        yield rows


def _decode_batches(decoder: Decoder) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                out = {"path": [], "doc_page": [], "line": [], "cells": []}
                for page_no, page in enumerate(decoder(bytes(content)), start=1):
                    for line_no, row in enumerate(page, start=1):
                        out["path"].append(path)
                        out["doc_page"].append(page_no)
                        out["line"].append(line_no)
                        out["cells"].append(row)
                    if not page:
                        # Keep empty pages countable so later page numbers stay right.
                        out["path"].append(path)
                        out["doc_page"].append(page_no)
                        out["line"].append(0)
                        out["cells"].append({})
                yield pd.DataFrame(out)
    return run


def read_paged_tables(spark: SparkSession, paths: str | Sequence[str],
                      columns: Sequence[str], decoder: Decoder = fixed_width_text_pages,
                      index_col: str = "index") -> DataFrame:
    """Extract the tables of every page of every document under ``paths``.

    Returns ``index`` (position in page-then-line order), ``page`` (numbered
    from 1 across documents in path order), ``line`` (from 1 within a page)
    and one text column per name in ``columns``; a column absent from a
    page's header, or a blank cell, is null.

    Each document is decoded by one task, so one document must fit in an
    executor's memory; many documents decode in parallel.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths) if not isinstance(paths, str)
                                                 else paths)
    decoded = files.select("path", "content").mapInPandas(_decode_batches(decoder), _DECODED)
    # Decode once: the rows feed several aggregations below.
    decoded = materialize(decoded, "paged-documents")
    # Page numbers continue across documents, in path order. Documents are dealt to
    # ranges of paths; pages are summed per range, then inside each range. The
    # range numbers are stored, as they could differ if worked out again.
    pages = materialize(
        decoded.groupBy("path").agg(F.max("doc_page").alias("_pages"))
        .repartitionByRange("path").withColumn("_range", F.spark_partition_id()),
        "paged-documents")
    before = (Window.unboundedPreceding, -1)
    ranges = pages.groupBy("_range").agg(F.sum("_pages").alias("_pages")).select(
        "_range", F.coalesce(F.sum("_pages").over(Window.orderBy("_range").rowsBetween(*before)),
                             F.lit(0)).alias("_range_offset"))
    inside = Window.partitionBy("_range").orderBy("path").rowsBetween(*before)
    offsets = (pages.withColumn("_inside", F.coalesce(F.sum("_pages").over(inside), F.lit(0)))
               .join(ranges, on="_range", how="inner")
               .select("path", (F.col("_range_offset") + F.col("_inside")).alias("_page_offset")))
    rows = (decoded.where(F.col("line") > 0)
            .join(offsets, on="path", how="inner")
            .select((F.col("_page_offset") + F.col("doc_page")).cast("int").alias("page"),
                    F.col("line").cast("int").alias("line"),
                    *[F.col("cells")[c].alias(c) for c in columns]))
    indexed = position_index(rows, "page", ["line"], name=index_col)
    return indexed.select(index_col, "page", "line", *columns)
