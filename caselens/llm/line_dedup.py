"""Removing the lines that a web site repeats on many of its pages.

A line is boilerplate if it stands on more than a given share of its host's pages.
Since a page has a limited number of lines, few lines can pass that share: at most
the mean number of lines on a page, divided by the share. They fit in one array
for each host. What is known of hosts is written before pages and lines meet it in
sorted joins, which Spark splits where a single host has very many of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.storage import written
from caselens.sources.tables import read_table

BOILERPLATE_SHARE = 0.2
LEAST_PAGES = 3  # a line on fewer pages of its host is not a repeated one

# Tags that end a line of text.
BREAKS = r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_host(url: Column) -> Column:
    """Lower-case host of a URL; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def text_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones; null html has none."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    lines = F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(F.regexp_replace(line, r"\s+", " ")))
    return F.coalesce(F.filter(lines, lambda line: line != ""), F.array().cast("array<string>"))


def drop_repeated_lines(pages: DataFrame, share: float = BOILERPLATE_SHARE) -> DataFrame:
    """Drop the boilerplate from ``lines`` of every page, judged by its ``host``.

    Returns all rows and columns, with the lines kept and ``n_dropped``; a column
    of that name is replaced. Pages without a host have no site to compare with
    and keep all lines. A line repeated within a page counts once for it.
    """
    pages = written(pages.drop("n_dropped", "_flagged"), "page-lines")
    hosts = pages.where("host IS NOT NULL")
    totals = written(hosts.groupBy("host").agg(F.count("*").alias("pages")), "page-hosts")
    hashed = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    counts = hosts.select("host", F.explode(hashed).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= LEAST_PAGES).join(totals.hint("merge"), "host").where(F.col("n") > share * F.col("pages"))
    flagged = written(often.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_flagged")), "repeated-lines")
    joined = pages.join(flagged.hint("merge"), F.col("host") == F.col("_host"), "left")
    kept = F.when(F.col("_flagged").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains(F.col("_flagged"), F.xxhash64(line)))
    )
    return joined.withColumn("_kept", kept).select(
        *(F.col("_kept").alias("lines") if c == "lines" else F.col(c) for c in pages.columns),
        (F.size("lines") - F.size("_kept")).alias("n_dropped"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of every page without its site's boilerplate: page_id, host, n_lines, n_dropped, text."""
    pages = read_table(spark, tables_dir, "pages")
    cleaned = drop_repeated_lines(pages.select("page_id", page_host(F.col("url")).alias("host"), text_lines(F.col("html")).alias("lines")))
    text = F.array_join("lines", "\n")
    return cleaned.select("page_id", "host", (F.size("lines") + F.col("n_dropped")).alias("n_lines"), "n_dropped", text.alias("text"))
