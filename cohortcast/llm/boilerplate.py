"""Web pages without the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.lines import line_hashes, lines_to_drop, without_lines
from cohortcast.session import materialize

#: Elements whose content is no text, and tags that begin a new line.  One that
#: is never closed hides the rest of the page.
HIDDEN = r"<(script|style|template|noscript)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
BREAKS = (r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header"
          r"|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>")
ENTITIES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The text of an HTML page, one line per block element."""
    for end in "\r\n":
        html = F.replace(html, F.lit(end), F.lit(" "))
    text = F.regexp_replace(html, f"(?is){HIDDEN}|{BREAKS}", "\n")
    text = F.regexp_replace(text, "<[^<>]*>", "")
    for entity, character in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def host(url: Column) -> Column:
    """The host of a URL in lower case; null when there is none."""
    return F.nullif(F.lower(F.regexp_extract(
        url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_lines(pages: DataFrame, max_ratio: float) -> DataFrame:
    """``(site, line)``: the lines that more than ``max_ratio`` of a site's pages
    have, and more than one page.  ``pages`` has ``site`` and ``lines`` (hashes).

    Tasks count their own pages first, so a line that a third of all pages have
    costs a row per task.  A null site is a site of its own.
    """
    found = (pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
             .filter("line IS NOT NULL").groupBy("site", "line").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    sites = pages.groupBy(F.col("site").alias("of_site")).agg(F.count(F.lit(1)).alias("total"))
    return (found.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
            .filter(F.col("n") > max_ratio * F.col("total")).select("site", "line"))


def drop_site_lines(pages: DataFrame, max_ratio: float = 0.2) -> DataFrame:
    """``(page_id, host, n_lines, n_dropped, text)``: every page's text without
    its site's boilerplate.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  A line is boilerplate when more than ``max_ratio`` of its host's
    pages have it, whatever the host's size; a line of a single page never is.
    Each row counts as a page, repeated ones too.  Pages without a host form one
    site.  A null page has an empty text; rows without an id keep their text whole.
    """
    texts = pages.select(F.col("page_id"), host(F.col("url")).alias("host"),
                         F.coalesce(page_text(F.col("html")), F.lit("")).alias("text"))
    texts = materialize(texts.withColumn("lines", line_hashes(F.col("text"))), "page-texts")
    hashed = texts.select(F.col("page_id").alias("document"), F.col("host").alias("site"), "lines")
    dropped = lines_to_drop(hashed, site_lines(hashed, max_ratio))
    lines = F.filter("lines", lambda x: x.isNotNull())
    return (texts.join(dropped, F.col("page_id") == F.col("document"), "left")
            .select("page_id", "host", F.size(lines).alias("n_lines"),
                    F.coalesce(F.size(F.filter(
                        lines, lambda x: F.array_contains("dropped", x))), F.lit(0))
                    .alias("n_dropped"),
                    without_lines(F.col("text"), F.col("dropped"), F.col("lines")).alias("text")))
