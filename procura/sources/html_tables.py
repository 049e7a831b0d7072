"""The first table of stored web pages, as rows keyed by its header cells.

Each page is parsed inside a Python worker with the standard library's HTML
parser; pages are independent, so the work is spread across tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTPUT_SCHEMA = "page_id string, row_index int, cells map<string,string>"


class _FirstTable(HTMLParser):
    """Collects the rows of the first <table> of a page (header row first).

    A cell or row without a closing tag ends where the next one starts.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.cell: list[str] | None = None

    def end_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append("".join(self.cell).strip())
        self.cell = None

    def end_row(self):
        self.end_cell()
        if self.row is not None:
            self.rows.append(self.row)
        self.row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth == 1 and tag == "tr":
            self.end_row()
            self.row = []
        elif self.depth == 1 and tag in ("td", "th") and self.row is not None:
            self.end_cell()
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self.end_row()
                self.done = True
        elif self.depth == 1 and tag in ("td", "th"):
            self.end_cell()
        elif self.depth == 1 and tag == "tr":
            self.end_row()

    def handle_data(self, data):
        if not self.done and self.cell is not None:
            self.cell.append(data)


def first_table_rows(html: str | None) -> list[dict[str, str]]:
    if not html:
        return []
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    parser.end_row()
    if not parser.rows:
        return []
    header, body = parser.rows[0], parser.rows[1:]
    return [{h: (r[i] if i < len(r) else "") for i, h in enumerate(header)} for r in body]


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            for i, cells in enumerate(first_table_rows(html), start=1):
                out.append((page_id, i, cells))
        yield pd.DataFrame(out, columns=["page_id", "row_index", "cells"])


def extract_html_tables(pages: DataFrame) -> DataFrame:
    """``pages(page_id, html)`` -> one row per body row of each page's first table."""
    return pages.select("page_id", "html").mapInPandas(_extract, OUTPUT_SCHEMA)
