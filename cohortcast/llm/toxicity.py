"""Toxicity scores of documents, from the most similar labelled examples.

Texts are TF-IDF vectors over the terms that mark toxic examples: words, and
the first letters of longer words, which catch a stem in all its forms.  The
nearest examples vote, each by its similarity, and are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.example_index import ExampleIndex
from cohortcast.session import materialize

#: So many first letters of a longer word are terms of their own.
STEMS = (4, 6, 8)
#: A term's hash has so many bits; the number of its text stands above them.
_TERM_BITS = 44
_TERM = (1 << _TERM_BITS) - 1
#: Texts are handled in groups of about so many characters.
_GROUP = 1 << 20
_PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_random = np.random.default_rng(13)
_BYTES = _random.integers(1, 2**63, 256, np.uint64)
_PLACES = _random.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def text_terms(texts: list[str | None]) -> np.ndarray:
    """One number per occurrence of a term: the text's number above
    ``_TERM_BITS``, the term's hash below.  Terms are the runs of letters and
    digits, in lower case, and the first ``STEMS`` letters of longer ones."""
    plain = [(text or "").lower().encode().translate(_PLAIN) for text in texts]
    data = np.frombuffer(b" " + b" ".join(plain) + b" ", np.uint8)
    letter = data != 32
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    first, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(first):
        return np.empty(0, np.int64)
    data = data[letter]
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    hashes = _BYTES[data] * _PLACES[place % len(_PLACES)]
    text = np.searchsorted(np.cumsum([len(p) + 1 for p in plain]), first - 1, "right")
    terms, texts_of = [np.add.reduceat(hashes, starts)], [text]
    characters = np.cumsum((data & 0xC0) != 0x80)
    place = characters - np.repeat(characters[starts], sizes)
    length = characters[starts + sizes - 1] - characters[starts] + 1
    for letters in STEMS:
        terms.append(np.add.reduceat(hashes * (place < letters), starts)[length > letters])
        texts_of.append(text[length > letters])
    found = np.concatenate(terms)
    found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - _TERM_BITS)
    return (np.concatenate(texts_of) << _TERM_BITS) | found.astype(np.int64)


def _grouped(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _GROUP or i + 1 == len(texts):
            yield slice(start, i + 1)
            start, size = i + 1, 0


def marking_terms(examples: DataFrame, min_strength: float, max_terms: int) -> np.ndarray:
    """The terms, as sorted hashes, that toxic examples (``text``, ``label``)
    have much more often than others: at least half of the examples with the
    term are toxic, and a chi-squared test gives at least ``min_strength``.  Of
    more than ``max_terms`` such terms the strongest are taken."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in _grouped(texts):
                found, n = np.unique(np.unique(text_terms(texts[part])) & _TERM, return_counts=True)
                yield pa.RecordBatch.from_pydict({"term": found, "toxic": n})

    n, toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return np.empty(0, np.int64)
    share = toxic / n
    # A term that only toxic examples have needs so many of them.
    rows = (examples.filter("label = 1").select("text").mapInArrow(count, "term long, toxic long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"))
            .filter(F.col("toxic") >= min_strength * share / (1 - share)).toPandas().sort_values("term"))
    terms, found = rows["term"].to_numpy(np.int64), rows["toxic"].to_numpy(float)
    others = examples.filter("label = 0").select(F.lit(None).alias("doc_id"), "text")
    expected = (found + document_frequency(term_vectors(others, terms), len(terms))) * share
    strength = (found - expected) ** 2 / (expected * (1 - share))
    marking = np.flatnonzero((2 * found * share >= expected) & (found > expected) & (strength >= min_strength))
    return np.sort(terms[marking[np.argsort(-strength[marking], kind="stable")[:max_terms]]])


def document_frequency(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """How many of ``vectors`` have each of the numbered terms."""
    rows = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    frequency = np.zeros(n_terms)
    frequency[rows["term"].to_numpy(np.int64)] = rows["count"]
    return frequency


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(doc_id, terms, times)``: which terms of the vocabulary, by number,
    every whole text has, and how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column("text").to_pylist(), []
            for part in _grouped(texts) if len(vocabulary) else ():
                terms = text_terms(texts[part])
                at = np.searchsorted(vocabulary, terms & _TERM)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == terms & _TERM
                found.append(((terms[known] >> _TERM_BITS) + part.start) * len(vocabulary) + at[known])
            keys, times = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
            terms = keys % max(1, len(vocabulary))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, pa.array(terms, pa.int64())),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))], ["doc_id", "terms", "times"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(count, "doc_id long, terms array<long>, times array<long>"))


@dataclass
class NearestExamples:
    """Votes of the nearest examples; ``usual`` is the toxic share of the
    examples without a marking term, and ``share`` that of all."""

    idf: np.ndarray
    index: ExampleIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    usual: float
    share: float
    k: int

    def score(self, terms: np.ndarray, times: np.ndarray) -> tuple[float, list[dict]]:
        """The chance that a text is toxic, and the examples that say so."""
        if not len(terms):
            return self.usual, []
        found, similar = self.index.nearest(terms, unit_weights(self.idf, terms, times), self.k)
        # One more vote, for the usual share, keeps a few distant examples from deciding.
        score = (similar @ self.labels[found] + self.share) / (similar.sum() + 1)
        return float(score), [{"doc_id": int(self.doc_ids[i]), "similarity": float(s), "toxic": int(self.labels[i])}
                              for i, s in zip(found, similar)]


def unit_weights(idf: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text, scaled to length 1."""
    weights = (1 + np.log(times)) * idf[terms]
    return weights / np.sqrt(weights @ weights)


def nearest_examples(vectors: DataFrame, labels: DataFrame, n_terms: int, k: int) -> NearestExamples:
    """Index the labelled rows of ``vectors``, with document frequencies of all."""
    total = vectors.count()
    idf = np.log((1 + total) / (1 + document_frequency(vectors, n_terms))) + 1
    rows = (vectors.join(F.broadcast(labels), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "label", "terms", "times").toPandas().sort_values("doc_id", kind="stable"))
    marked = rows[rows["terms"].map(len) > 0]
    others = rows[rows["terms"].map(len) == 0]["label"]
    weights = [unit_weights(idf, a, b) for a, b in zip(marked["terms"], marked["times"])]
    index = ExampleIndex(np.repeat(np.arange(len(marked)), [len(w) for w in weights]),
                         np.concatenate([*marked["terms"], np.empty(0, np.int64)]).astype(np.int64),
                         np.concatenate([*weights, np.empty(0)]), len(marked), n_terms)
    share = (rows["label"].sum() + 1) / (len(rows) + 2)
    return NearestExamples(idf, index, marked["doc_id"].to_numpy(np.int64), marked["label"].to_numpy(np.int64),
                           float((others.sum() + share) / (len(others) + 1)), float(share), k)


def toxicity_scores(docs: DataFrame, labels: DataFrame, k: int = 15, threshold: float = 0.5,
                    max_examples: int = 20_000, max_terms: int = 4096, min_strength: float = 30.0) -> DataFrame:
    """``(doc_id, score, predicted, evidence)`` for every row of ``docs``
    (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``toxic``).

    ``evidence`` lists the nearest examples, at most ``k``.  Beyond
    ``max_examples`` labels those whose hashed ids come first are used; document
    frequencies cover all of ``docs``.  ``predicted`` is 1 from ``threshold`` on.
    Null and empty texts get the score of texts without marking terms; without
    examples every score is 0.5.  Of several labels of a document the highest counts.
    Repeated rows are scored each; other columns are ignored.
    """
    chosen = materialize(labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
                         .groupBy(F.col("doc_id").cast("long").alias("labelled_id"))
                         .agg(F.max("toxic").cast("long").alias("label"))
                         .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_examples), "toxic-labels")
    examples = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
    vocabulary = marking_terms(examples, min_strength, max_terms)
    vectors = materialize(term_vectors(docs, vocabulary), "term-vectors")
    model = nearest_examples(vectors, chosen, len(vocabulary), k)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, tuple] = {}  # texts with equal terms have equal scores
        for batch in batches:
            found = []
            for vector in zip(*(batch.column(name).to_pylist() for name in ("terms", "times"))):
                key = tuple(map(tuple, vector))
                if key not in known:
                    known[key] = model.score(*(np.array(x, np.int64) for x in vector))
                found.append(known[key])
            scores, evidence = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
                    [("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())])))],
                ["doc_id", "score", "evidence"])
            known.clear()

    return (vectors.mapInArrow(score, "doc_id long, score double, evidence array<struct<doc_id:long,"
                                      "similarity:double,toxic:int>>")
            .select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence"))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)`` for all of ``docs``,
    learned without the label of any held-out document."""
    scores = toxicity_scores(docs, labels.filter(~held_out(F.col("doc_id"))))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")
