"""How many documents of a site share a line, and texts without such lines.

Lines are compared in a normal form: lower case, digits as 0, white space
collapsed.  Only 64-bit hashes of lines are shuffled, never the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.text import let, words


def split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def normal_form(line: Column) -> Column:
    """The words of a line in lower case, with every digit as 0."""
    return words(F.regexp_replace(F.lower(line), "[1-9]", "0"))


def line_hash(line: Column) -> Column:
    """Hash of a line's normal form; null for a line without a word."""
    return let(normal_form(line), lambda w: F.when(F.size(w) > 0, F.xxhash64(w)))


def line_hashes(text: Column) -> Column:
    """One hash per line of a text, in order; null for lines without a word."""
    return F.transform(split_lines(text), line_hash)


def documents_per_line(docs: DataFrame) -> DataFrame:
    """``(site, line, documents, site_documents)`` for the lines that at least
    two documents of a site share.

    ``docs`` has ``site``, ``version`` and ``lines`` (an array of hashes).
    Documents of one site with the same ``version`` count as one, so copies of
    a page do not make its text look like boilerplate.  Counts go through
    (site, line, version) first: a line that a third of all pages share is
    summed by many tasks.  A null site is a site of its own.
    """
    seen = (docs.select("site", "version", F.explode(F.array_distinct("lines")).alias("line"))
            .filter("line IS NOT NULL").distinct())
    shared = (seen.groupBy("site", "line").agg(F.count(F.lit(1)).alias("documents"))
              .filter("documents > 1"))
    sites = (docs.select("site", "version").distinct()
             .groupBy(F.col("site").alias("of_site"))
             .agg(F.count(F.lit(1)).alias("site_documents")))
    return (shared.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
            .drop("of_site"))


def lines_to_drop(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """``(document, dropped)``: for each document with a frequent line, the
    hashes of those lines.  ``frequent`` has ``site`` and ``line``."""
    occurrences = docs.select(
        "document", "site", F.explode(F.array_distinct("lines")).alias("line"))
    by = frequent.select(F.col("site").alias("of_site"), F.col("line").alias("of_line"))
    return (occurrences.join(by, (F.col("line") == F.col("of_line"))
                             & F.col("site").eqNullSafe(F.col("of_site")))
            .groupBy("document").agg(F.collect_set("line").alias("dropped")))


def without_lines(text: Column, dropped: Column, hashes: Column | None = None) -> Column:
    """The text without the lines whose hash is in ``dropped``; a null
    ``dropped`` leaves it as it is.  ``hashes`` are the text's
    :func:`line_hashes`, where they are known already."""
    kept = F.filter(split_lines(text), lambda x, i: ~F.coalesce(F.array_contains(
        dropped, line_hash(x) if hashes is None else F.get(hashes, i)), F.lit(False)))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(kept, "\n"))
