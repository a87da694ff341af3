"""Quality scores of documents, learned from labelled ones.

The features are shares of kinds of characters, words and lines in the whole
text, computed by Spark; only they, as a few numbers per document, reach the
model (see ``additive_model``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.additive_model import AdditiveModel, fit_additive_model
from cohortcast.llm.text import count_characters, let, total, words

#: Kinds of characters whose share of a text is a feature.
KINDS = {"digits": "[0-9]", "symbols": r"[#*$%&|<>{}\[\]()=_~^\\/@]", "marks": "[.,;:]",
         "exclamations": "[!?]", "capitals": "[A-Z]"}


def text_features(text: Column) -> dict[str, Column]:
    """Named features of a text, as doubles; all 0 for an empty or null one."""
    text = F.coalesce(text, F.lit(""))
    counted = let(words(text), lambda w: F.struct(
        F.size(w).alias("words"), F.length(F.array_join(w, "")).alias("characters"), F.size(F.array_distinct(w)).alias("distinct"),
        F.size(F.filter(w, lambda x: F.length(x) > 25)).alias("long"),
        total(F.transform(w, lambda x, i: (x == F.get(w, i - 1)).cast("long"))).alias("same")))
    lines = let(F.split(text, "\n"), lambda x: F.struct(
        F.size(x).alias("lines"), F.size(F.array_distinct(x)).alias("distinct")))
    n, characters = (F.greatest(counted[name], F.lit(1)) for name in ("words", "characters"))
    return {
        "log_words": F.log1p(counted["words"]),
        "word_length": counted["characters"] / n,
        "distinct_words": counted["distinct"] / F.sqrt(n),
        "repeats": F.coalesce(counted["same"], F.lit(0)) / n,
        "long_words": counted["long"] / n,
        "repeated_lines": 1 - lines["distinct"] / lines["lines"],
        "words_per_line": F.log1p(n / lines["lines"]),
        **{name: count_characters(text, kind) / characters for name, kind in KINDS.items()},
    }


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on the documents that have a 0 or 1 in ``labels.quality``.

    Beyond ``max_rows`` labels, those whose hashed ids come first are used; the
    model is small, and more rows change it little.  Only these rows' features
    reach the driver.
    """
    chosen = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
              .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "label", *(c.cast("double").alias(name)
                                         for name, c in text_features(F.col("text")).items()))
            .toPandas().sort_values("doc_id"))
    values = rows.drop(columns=["doc_id", "label"]).to_numpy(float)
    return fit_additive_model(values, rows["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: AdditiveModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` of every document; other columns are
    ignored.  ``predicted`` is 1 from ``threshold`` on."""
    features = [c.cast("double").alias(name) for name, c in text_features(F.col("text")).items()]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(values))],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), *features)
            .mapInArrow(score, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for all of ``docs``, by a model
    that saw no label of a held-out document."""
    model = train_quality_model(docs, labels.filter(~held_out(F.col("doc_id"))))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
