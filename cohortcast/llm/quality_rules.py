"""Rules that a document must meet to stay in a corpus.

Some rules look at one text: too few words, or too many words inside passages
that the text repeats.  The last looks across documents: lines that many
documents of a source share are taken out, and a document that consisted
mostly of such lines is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.lines import (documents_per_line, lines_to_drop, normal_form, split_lines,
                                  without_lines)
from cohortcast.llm.text import count_characters, let, total, whole_rows, words
from cohortcast.session import materialize

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


def repeated_window_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs at least
    twice; ``hashes`` has one hash per word."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - window + 1, F.lit(0))),
                          lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, window))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(
            found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = let(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, i: F.coalesce(x.hash == F.get(p, i - 1).hash, F.lit(False))
                     | F.coalesce(x.hash == F.get(p, i + 1).hash, F.lit(False))),
            lambda x: x["at"])))
        # Each start covers a whole window, or the words up to the next start.
        return let(starts, lambda s: total(F.transform(
            s, lambda x, i: F.least(F.lit(window), F.get(s, i + 1) - x).cast("long"))))

    return let(windows, lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(F.lit(0)))


def text_measures(text: Column) -> Column:
    """What the rules need to know of one text, as a struct; ``version`` is a
    digest of all its lines, which only copies of a text share."""
    lines = F.filter(F.transform(split_lines(text), lambda x: let(
        normal_form(x), lambda w: F.struct(x.alias("line"), F.xxhash64(w).alias("hash"),
                                           F.size(w).alias("words")))), lambda x: x["words"] > 0)
    found = let(words(text), lambda w: let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
        F.size(h).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(h).cast("long").alias("n_repeat_words"))))
    return let(F.struct(lines.alias("lines"), found.alias("found")), lambda m: F.struct(
        m.found.n_words.alias("n_words"), m.found.word_chars.alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        (F.size(m.lines) - F.size(F.array_distinct(m.lines.line))).cast("long").alias("n_dup_lines"),
        m.found.n_repeat_words.alias("n_repeat_words"),
        F.xxhash64(m.lines.hash).alias("version"),
        F.transform(m.lines, lambda x: F.struct(x["hash"], x["words"])).alias("lines")))


def quality_verdicts(docs: DataFrame, max_share: float = 0.02, min_documents: int = 10,
                     min_left: float = 0.3) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``base_failed`` says that the text has fewer than 20 words, or
    more than 30% of them in repeated 8-word passages.  A line is shared when
    at least ``min_documents`` documents of the source have it and more than
    ``max_share`` of all; copies of one text count as one document.
    ``dropped`` has the hashes of a document's shared lines.  A document with
    less than ``min_left`` of its words outside them is rejected.  A null text
    has no words and so fails; a null source is a source of its own.
    """
    measured = docs.select(
        "doc_id", F.col("source").alias("site"),
        text_measures(F.coalesce("text", F.lit(""))).alias("m")).select("doc_id", "site", "m.*")
    measured = materialize(measured, "text-measures")
    hashed = measured.select(F.col("doc_id").alias("document"), "site", "version",
                             F.col("lines.hash").alias("lines"))
    frequent = documents_per_line(hashed).filter(
        (F.col("documents") >= min_documents)
        & (F.col("documents") > max_share * F.col("site_documents")))
    dropped = lines_to_drop(hashed, frequent)
    left = total(F.transform(
        F.filter("lines", lambda x: ~F.coalesce(F.array_contains("dropped", x["hash"]), F.lit(False))),
        lambda x: x["words"].cast("long")))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (measured.join(dropped, F.col("doc_id") == F.col("document"), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", base_failed.alias("base_failed"),
                    (~base_failed & (left >= min_left * F.col("n_words"))).alias("kept"),
                    left.alias("n_words_left"), "dropped"))


def keep_good_documents(docs: DataFrame, **limits: float) -> DataFrame:
    """``docs`` without the rejected documents, and without shared lines in
    the others; ``n_chars``, where there is such a column, follows the text."""
    kept = (quality_verdicts(docs, **limits).filter("kept")
            .select(F.col("doc_id").alias("kept_id"), "dropped").dropDuplicates(["kept_id"]))
    cleaned = (whole_rows(docs).join(kept, F.col("row.doc_id").eqNullSafe(F.col("kept_id")))
               .select("row", without_lines(F.col("row.text"), F.col("dropped")).alias("cleaned")))
    changed = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
