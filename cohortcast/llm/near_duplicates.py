"""Classes of near-identical documents.

1. Exact copies collapse to the copy with the lowest id.
2. Every remaining text draws consistent weighted samples of its TF-IDF
   weighted five-word shingles; texts that agree on a whole band of samples
   share a bucket.
3. In every bucket all members are compared with the most central one, which
   shares its buckets with the most texts, by the weighted Jaccard similarity of
   their whole texts.  Connected components of the similar pairs are the classes.
4. Members outside the class of their bucket's centre are compared with all
   others of the bucket, many at once, and the classes they link are joined.

One minus the similarity is a distance, so two texts whose distances to the
centre differ by more than similar texts may be apart need no comparison.  Every
other pair that shares a bucket is compared or already in one class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm import shingles
from cohortcast.llm.components import connected_components
from cohortcast.llm.hot_keys import join_fact
from cohortcast.llm.text import whole_rows
from cohortcast.session import materialize

#: So many texts of a bucket are compared with as many others at once.
BLOCK = 256


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 12,
                           rows: int = 4) -> DataFrame:
    """``(doc_id, class_id)`` for every row of ``docs`` (``doc_id``, ``text``);
    ``class_id`` is the lowest id of the document's class.

    Two texts are linked when their weighted Jaccard similarity is at least
    ``similarity``; ``bands`` of ``rows`` samples each find 99.8% of the pairs
    at 0.8, and more of the closer ones.  Texts without a word, null ones too,
    are alike to nothing.  Rows without an id stay alone, with a null class.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    idf = word_rarity(docs)
    sampled = materialize(_sampled(docs, idf, bands, rows), "samples")
    copies = (sampled.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
              .groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    classes = _classes_of_texts(docs, sampled, copies, idf, similarity)
    found = (copies.join(classes, F.col("first_id") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "first_id").alias("found")))
    return (join_fact(sampled.select("doc_id", "digest"), found, "digest", by="doc_id", how="left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id")).alias("class_id")))


def keep_one_per_class(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with one row of each class, the one with the lowest id; rows
    without an id all stay."""
    first = (near_duplicate_classes(docs, **options).filter("doc_id = class_id")
             .select(F.col("doc_id").alias("kept_id")).distinct())
    named = whole_rows(docs).join(first, F.col("row.doc_id") == F.col("kept_id"), "left_semi").select("row.*")
    return named.dropDuplicates(["doc_id"]).union(docs.filter("doc_id IS NULL"))


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket of words over all texts.

    What reaches the driver is one number for each of the fixed number of
    buckets, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(shingles.WORD_BUCKETS, np.int64)
        n = 0
        for batch in batches:
            texts = _texts(batch.column("text"))
            n += len(texts)
            for group in shingles.groups(texts):
                found += shingles.word_buckets(texts[group])
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(at, -1),
                                          "documents": np.append(found[at], n)})

    rows = (docs.select("text").mapInArrow(count, "bucket long, documents long")
            .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas())
    found = dict(zip(rows["bucket"], rows["documents"]))
    total = found.pop(-1, 0)
    documents = np.zeros(shingles.WORD_BUCKETS)
    documents[list(found)] = list(found.values())
    return shingles.rarity(documents, total)


def _sampled(docs: DataFrame, idf: np.ndarray, bands: int, rows: int) -> DataFrame:
    """``(doc_id, digest, keys)``: a digest of the text and one key per band;
    both null for texts without a word."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = shingles.ConsistentSampler(bands * rows)
        for batch in batches:
            texts = _texts(batch.column("text"))
            digests, keys = [], []
            for group in shingles.groups(texts):
                sets = shingles.shingles(texts[group], idf)
                found = iter(shingles.band_keys(sampler.samples(sets), rows))
                for text, size in zip(texts[group], np.diff(sets.first)):
                    keys.append(next(found) if size else None)
                    digests.append(hashlib.blake2b(text, digest_size=16).digest() if size else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "digest", "keys"])

    return docs.mapInArrow(sample, "doc_id long, digest binary, keys array<long>")


def _classes_of_texts(docs: DataFrame, sampled: DataFrame, copies: DataFrame,
                      idf: np.ndarray, similarity: float) -> DataFrame:
    """``(node, component)`` for the different texts that are like others."""
    sampled = materialize(sampled.join(copies.select("first_id"), F.col("doc_id") == F.col("first_id"),
                                       "left_semi").select("doc_id", "keys")
                          .dropDuplicates(["doc_id"]), "texts-once")
    members = _shared_buckets(sampled.select("doc_id", F.explode("keys").alias("key")))
    texts = materialize(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]), "bucket-texts")
    members = materialize(join_fact(members, _centres(members), "key", by="doc_id"), "centres")
    pairs = members.filter("doc_id <> anchor").groupBy("doc_id", "anchor").agg(F.max("n").alias("n"))
    compared = materialize(_compared(pairs, texts, idf), "similarities")
    classes = materialize(connected_components(
        compared.filter(F.col("similarity") >= similarity)
        .select(F.col("doc_id").alias("a"), F.col("anchor").alias("b"))), "classes")
    links = materialize(_links_in_blocks(_open_members(members, compared, classes, similarity),
                                         texts, idf, similarity), "links")
    if links.isEmpty():
        return classes
    return connected_components(links.union(classes.select("node", "component")))


def _shared_buckets(members: DataFrame) -> DataFrame:
    """The rows of ``members`` whose bucket has several texts, with ``n``, the
    bucket's size."""
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return materialize(join_fact(members, shared, "key", by="doc_id"), "buckets")


def _centres(members: DataFrame) -> DataFrame:
    """``(key, anchor)``: every bucket's most central text."""
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    best = F.max(F.struct("weight", (-F.col("doc_id")).alias("first"), "doc_id"))
    return (members.join(weights, "doc_id").groupBy("key").agg(best.alias("best"))
            .select("key", F.col("best.doc_id").alias("anchor")))


def _open_members(members: DataFrame, compared: DataFrame, classes: DataFrame,
                  similarity: float) -> DataFrame:
    """``(key, doc_id, own, outside, n_outside, n_inside)``: the members that may
    be similar to one of another class with which they were not compared.

    ``own`` is a member's class, ``outside`` says that it is not the centre's;
    the counts are those of the bucket.
    """
    own = classes.select(F.col("node").alias("doc_id"), F.col("component").alias("own"))
    centre = classes.select(F.col("node").alias("anchor"), F.col("component").alias("centre"))
    known = members.filter("n > 2").join(compared, ["doc_id", "anchor"], "left").join(own, "doc_id", "left")
    placed = (join_fact(known, centre, "anchor", by="doc_id", how="left")
              .select("key", "doc_id", F.coalesce("own", "doc_id").alias("own"),
                      F.coalesce("centre", "anchor").alias("centre"),
                      (1 - F.coalesce("similarity", F.lit(1.0))).alias("distance"),
                      (F.col("doc_id") == F.col("anchor")).alias("is_centre"))
              .withColumn("outside", F.col("own") != F.col("centre")))
    nearest = (placed.filter("outside").groupBy("key")
               .agg(F.min("distance").alias("nearest")))
    # The centre itself was compared with all.  The margin is for rounding.
    reach = F.col("nearest") - (1 - similarity) - 1e-6
    near = materialize(join_fact(placed, nearest, "key", by="doc_id").filter(
        F.col("outside") | (~F.col("is_centre") & (F.col("distance") >= reach)))
        .select("key", "doc_id", "own", "outside"), "open-members")
    counts = (near.groupBy("key").agg(
        F.count_if("outside").alias("n_outside"), F.count_if(~F.col("outside")).alias("n_inside"),
        F.min("own").alias("low"), F.max("own").alias("high"))
        .filter("low < high").drop("low", "high"))
    return join_fact(near, counts, "key", by="doc_id")


def _links_in_blocks(members: DataFrame, texts: DataFrame, idf: np.ndarray,
                     similarity: float) -> DataFrame:
    """``(a, b)``: classes that similar texts of one bucket link.

    A bucket's members are dealt into blocks of about ``BLOCK``, first those
    outside the centre's class, and every two blocks with such members meet in
    a group of their own.  So a large bucket is spread over many tasks.
    """
    def link(table: pa.Table) -> pa.Table:
        own = table.column("own").to_numpy()
        found = shingles.linked(_texts(table.column("text").combine_chunks()), own,
                                np.flatnonzero(table.column("outside").to_numpy()), idf, similarity)
        pairs = np.unique(np.stack([own, found])[:, own != found], axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    outer, inner = F.ceil(F.col("n_outside") / BLOCK), F.ceil(F.col("n_inside") / BLOCK)
    dealt = F.xxhash64("doc_id")
    slot = F.when(F.col("outside"), F.pmod(dealt, outer)).otherwise(
        outer + F.pmod(dealt, F.greatest(inner, F.lit(1))))
    meets = F.sequence(F.lit(0).cast("long"), F.when(F.col("outside"), outer + inner).otherwise(outer) - 1)
    met = (members.withColumn("slot", slot)
           .withColumn("other", F.explode(F.filter(
               meets, lambda x: (x != F.col("slot")) | (outer + inner == 1))))
           .select("key", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"),
                   "doc_id", "own", "outside"))
    return (met.join(texts, "doc_id").select("key", "low", "high", "own", "outside", "text")
            .groupBy("key", "low", "high").applyInArrow(link, "a long, b long").distinct())


def _compared(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """``(doc_id, anchor, similarity)`` of whole texts.

    ``n`` is about how many others share the anchor; each ``BLOCK`` of them get a
    copy of its text, so the comparisons of one anchor are spread over tasks.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [t for pair in zip(_texts(batch.column("text")), _texts(batch.column("anchor_text")))
                    for t in pair]
            found = [shingles.weighted_jaccard(shingles.shingles(both[group], idf))
                     for group in shingles.groups(both, of=2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("anchor"),
                 pa.array(np.concatenate(found or [np.empty(0)]), pa.float64())],
                ["doc_id", "anchor", "similarity"])

    dealt = pairs.select("doc_id", "anchor", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BLOCK)).alias("part"))
    anchor_texts = dealt.select("anchor", "part").distinct().join(
        texts.select(F.col("doc_id").alias("anchor"), F.col("text").alias("anchor_text")), "anchor")
    return (dealt.join(texts, "doc_id").join(anchor_texts, ["anchor", "part"])
            .mapInArrow(compare, "doc_id long, anchor long, similarity double"))


def _texts(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
