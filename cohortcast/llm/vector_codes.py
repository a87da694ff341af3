"""Vectors as short codes: a few bits per part name the nearest codebook entry.

A vector is cut into equal parts, and every part position has a codebook of its
own, learned by Lloyd's method on whole numbers, so results do not depend on
the order of rows.  Each batch of vectors gets one cover tree per part, stored
once (see ``cover_tree``); a round of learning walks these trees instead of
comparing every vector, and only sums per entry reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from cohortcast.llm.cover_tree import CoverTree, cover_tree, nearest_entries
from cohortcast.operators.factors import usable_vectors
from cohortcast.session import materialize

#: Components become whole numbers of 1/SCALE; larger ones than LARGEST count as that.
SCALE, LARGEST = 4096, 1 << 26
_TREE = ("order array<int>, first array<int>, last array<int>, radius array<double>, "
         "child array<int>, children array<int>, sums array<long>")


def finite_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector has only finite components and the most common
    length, and that length."""
    x = F.col(column)
    finite = vectors.filter(x.isNotNull() & ~F.exists(x, lambda v: F.isnan(v) | (F.abs(v) == float("inf"))))
    return usable_vectors(finite, column)


def whole_parts(values: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (one per row) as whole numbers, cut into equal parts: an array
    of part, vector and place.  Zeros fill a last part that is too short."""
    whole = np.clip(np.floor(values.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))
    return np.ascontiguousarray(whole.reshape(len(whole), parts, whole.shape[1] // parts).transpose(1, 0, 2))


def vector_trees(vectors: DataFrame, column: str, dims: int, parts: int) -> DataFrame:
    """One row per batch of ``vectors``: its other columns as arrays, ``points``
    and ``trees``, a cover tree per part."""
    others = [f for f in vectors.schema.fields if f.name != column]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
            points = whole_parts(values.reshape(-1, dims), parts)
            trees = [dict(zip(CoverTree.__dataclass_fields__, map(np.ravel, astuple(cover_tree(p)))))
                     for p in points]
            kept = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(f.name)) for f in others]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array([points.ravel()], pa.list_(pa.int32())), pa.array([trees], _tree_type())],
                [*(f.name for f in others), "points", "trees"])

    schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in others]
                        + StructType.fromDDL(f"points array<int>, trees array<struct<{_TREE}>>").fields)
    return vectors.mapInArrow(build, schema)


def _tree_type() -> pa.DataType:
    kinds = {"int": pa.int32(), "double": pa.float64(), "long": pa.int64()}
    return pa.list_(pa.struct([(name, pa.list_(kinds[kind[6:-1]])) for name, kind in
                               (column.split() for column in _TREE.split(", "))]))


def _read_trees(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[int, list]]:
    """Row number and ``(points, tree)`` of every part, for each stored batch."""
    for row in range(batch.num_rows):
        points = batch.column("points")[row].values.to_numpy().astype(np.int64).reshape(parts, -1, width)
        stored = batch.column("trees")[row].values
        trees = []
        for part in range(parts):
            tree = CoverTree(*(stored.field(name)[part].values.to_numpy()
                               for name in CoverTree.__dataclass_fields__))
            tree.sums = tree.sums.reshape(-1, width)
            trees.append((points[part], tree))
        yield row, trees


def learn_codebooks(trees: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (part, entry, place) after so many rounds: every part goes
    to its nearest entry, and every entry to the mean of its parts, rounded
    down.  Entries without parts stay."""
    parts, _, width = codebooks.shape
    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], books: np.ndarray = codebooks
                   ) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for batch in batches:
                for _, stored in _read_trees(batch, parts, width):
                    for part, (points, tree) in enumerate(stored):
                        _, count, total = nearest_entries(points, tree, books[part])
                        counts[part] += count
                        sums[part] += total
            part, entry, place = np.indices(books.shape).reshape(3, -1)
            yield pa.RecordBatch.from_pydict({
                "part": part, "entry": entry, "place": place, "total": sums.ravel(),
                "n": np.repeat(counts.ravel(), width)})

        # One row per component of the codebooks, whatever the number of vectors.
        found = (trees.select("points", "trees")
                 .mapInArrow(totals, "part long, entry long, place long, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                 .filter("n > 0").toPandas())
        codebooks = codebooks.copy()
        codebooks[found["part"], found["entry"], found["place"]] = found["total"] // found["n"]
    return codebooks


def vector_codes(trees: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Every vector's other columns, its ``code`` (two hex digits per part) and
    ``error``, the squared distances of its parts to their entries."""
    parts, _, width = codebooks.shape
    others = [f for f in trees.schema.fields if f.name not in ("points", "trees")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stored in _read_trees(batch, parts, width):
                codes, error = [], 0
                for (points, tree), book in zip(stored, codebooks):
                    codes.append(nearest_entries(points, tree, book)[0])
                    error = error + ((points - book[codes[-1]]) ** 2).sum(axis=1)
                digits = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name)[row].values for f in others),
                     pa.array([digits[i:i + 2 * parts] for i in range(0, len(digits), 2 * parts)]),
                     pa.array(error, pa.int64())],
                    [*(f.name for f in others), "code", "error"])

    schema = StructType([StructField(f.name, f.dataType.elementType) for f in others]
                        + StructType.fromDDL("code string, error long").fields)
    return trees.mapInArrow(encode, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as comma-separated decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for the rows of
    ``vectors`` (``vec_id``, ``embedding``, ``label``) with a usable vector.

    Null vectors, those with a null or non-finite component and those of another
    than the most common length are left out.  The codebooks, of at most 256
    entries, start as the parts of the vectors with the lowest ids (null last, ties
    by content); fewer vectors make fewer entries.  ``label_error`` is the error of all
    rows of a label, null being one.  Repeated rows are rows of their own; other
    columns are ignored.
    """
    kept, dims = finite_vectors(vectors.select("vec_id", "label", "embedding"), "embedding")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    books = whole_parts(np.array([row["embedding"] for row in first]).reshape(len(first), dims), parts)
    trees = materialize(vector_trees(kept, "embedding", dims, parts), "vector-trees")
    if first:
        books = learn_codebooks(trees, books, rounds)
    coded = materialize(vector_codes(trees, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codebook_digest(books)).alias("codebooks_sha256")))
