"""Rows and values pulled out of stored web pages.

Pages are parsed on the executors with the standard library's
``html.parser`` inside ``mapInPandas`` (Arrow batches of pages in, rows
out). A JVM-side filter first drops pages that cannot hold what a job
looks for, so most pages never reach Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpflow.operators.common import running_before

# Elements that never have children or an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Node:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []  # Node or str

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self, tag: str) -> Iterator[Node]:
        """Descendants with ``tag``, in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Node(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data  # the parser may hand over one text in parts
        elif data:
            siblings.append(data)


def parse(html: str | None) -> Node | None:
    if not html:
        return None
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:
        return None
    return builder.root


def first_child_text(node: Node) -> str | None:
    """Text of the first child node: itself if text, else its full text."""
    if not node.children:
        return None
    child = node.children[0]
    return child if isinstance(child, str) else child.text()


def table_rows(html: str | None, table_index: int) -> list[list[str]]:
    """Cell texts of each row but the first of the chosen table."""
    root = parse(html)
    if root is None:
        return []
    tables = list(root.iter("table"))
    if not -len(tables) <= table_index < len(tables):
        return []
    rows = list(tables[table_index].iter("tr"))[1:]
    return [[td.text() for td in tr.iter("td")] for tr in rows]


def column_codes(html: str | None, cell: int = 7) -> list[tuple[int, str]]:
    """(row_no, first-child text of cell ``cell``) per data row of the
    first table that has the cell and a child in it."""
    root = parse(html)
    if root is None:
        return []
    table = next(root.iter("table"), None)
    if table is None:
        return []
    out = []
    for row_no, tr in enumerate(list(table.iter("tr"))[1:]):
        cells = list(tr.iter("td"))
        if len(cells) > cell:
            value = first_child_text(cells[cell])
            if value is not None:
                out.append((row_no, value))
    return out


def element_value(html: str | None, tag: str, attr: str, value: str) -> str | None:
    """First-child text of the first ``tag`` whose ``attr`` equals ``value``."""
    root = parse(html)
    if root is None:
        return None
    for node in root.iter(tag):
        if node.attrs.get(attr) == value:
            return first_child_text(node)
    return None


def html_table_rows(pages: DataFrame, table_index: int = 1) -> DataFrame:
    """(page_id, row_no, cells) of the chosen table of every page."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [(pid, i, cells) for pid, html in zip(b["page_id"], b["html"])
                   for i, cells in enumerate(table_rows(html, table_index))]
            yield pd.DataFrame(out, columns=["page_id", "row_no", "cells"])

    candidates = pages.where(F.col("html").rlike("(?i)<table")).select("page_id", "html")
    return candidates.mapInPandas(rows, "page_id long, row_no int, cells array<string>")


def html_symbol_codes(pages: DataFrame, cell: int = 7) -> DataFrame:
    """(page_id, row_no, code) from the first table of every page."""
    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = [(pid, i, code) for pid, html in zip(b["page_id"], b["html"])
                   for i, code in column_codes(html, cell)]
            yield pd.DataFrame(out, columns=["page_id", "row_no", "code"])

    candidates = pages.where(F.col("html").rlike("(?i)<table")).select("page_id", "html")
    return candidates.mapInPandas(codes, "page_id long, row_no int, code string")


def element_values(pages: DataFrame, tag: str = "span", attr: str = "data-field",
                   value: str = "last") -> DataFrame:
    """(page_id, url, fetched_at, value) for pages holding the element."""
    def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            v = [element_value(h, tag, attr, value) for h in b["html"]]
            out = b[["page_id", "url", "fetched_at"]].assign(value=v)
            yield out[out["value"].notna()]

    candidates = (pages.where(F.lower("html").contains(attr.lower()))
                  .select("page_id", "url", "fetched_at", "html"))
    return candidates.mapInPandas(values, "page_id long, url string, fetched_at timestamp, value string")


def with_mood(priced: DataFrame, messages: DataFrame) -> DataFrame:
    """Priced pages (page_id, url, fetched_at, price) with ``change``, the
    difference to the URL's page before, and ``neg`` and ``pos``, the messages
    (at, prediction) of each class since then.

    Messages are counted by time once and added up along one time line with
    the times of the pages; a page's counts are the difference between its
    running totals and those of the page before.
    """
    sent = messages.groupBy("at").agg(F.count_if(F.col("prediction") == 0).alias("n_neg"),
                                      F.count_if(F.col("prediction") == 1).alias("n_pos"))
    polls = priced.select(F.col("fetched_at").alias("at")).distinct().withColumn("poll", F.lit(1))
    line = sent.withColumn("poll", F.lit(0)).unionByName(polls, allowMissingColumns=True).withColumn("all", F.lit(0))
    order = [F.col("at"), F.col("poll")]  # messages sent at the time of a poll count for it
    neg = running_before(line, ["all"], order, "n_neg", "sum_neg")
    totals = (running_before(neg, ["all"], order, "n_pos", "sum_pos").where("poll = 1")
              .select(F.col("at").alias("fetched_at"), F.coalesce("sum_neg", F.lit(0)).alias("sum_neg"),
                      F.coalesce("sum_pos", F.lit(0)).alias("sum_pos")))
    # the page before is the latest of the earlier ones
    page = F.struct("fetched_at", "page_id", "price", "sum_neg", "sum_pos")
    before = running_before(priced.join(totals, "fetched_at").withColumn("page", page), ["url"],
                            [F.col("fetched_at"), F.col("page_id")], "page", "last", "max")
    return before.select("page_id", "url", "fetched_at", "price", (F.col("price") - F.col("last.price")).alias("change"),
                         (F.col("sum_neg") - F.coalesce("last.sum_neg", F.lit(0))).alias("neg"),
                         (F.col("sum_pos") - F.coalesce("last.sum_pos", F.lit(0))).alias("pos"))
