"""Documents that contain passages of benchmark items.

Every run of 13 words of a benchmark item is a pattern (a shorter item is one
pattern), and a multi-pattern search in the manner of Wu and Manber finds all
patterns in one pass over a text: a table gives, for the last two words of the
current position, how many words can be skipped because no pattern has them
any nearer to its end.  Only positions that allow no skip are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WINDOW = 13
#: Benchmark texts of this size make search tables of some hundred MB.
MAX_BYTES = 4 << 20
_STRETCHES = "array<struct<start:long,stop:long>>"
#: Bytes that are no part of a word become spaces, A to Z become lower case.
_PLAIN = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
               for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or "").encode().translate(_PLAIN).split()


class PatternSearch:
    """Finds word sequences of one length (``size``) in lists of words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]], size: int):
        self.size, self.block = size, min(2, size)
        self.longest_skip = size - self.block + 1
        self.skips: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, size + 1):
                block = pattern[end - self.block:end]
                self.skips[block] = min(self.skips.get(block, size), size - end)
            self.buckets[pattern[size - self.block:]][pattern] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Where patterns begin, in order, with the items they come from."""
        at, skips, longest = self.size, self.skips.get, self.longest_skip
        while at <= len(words):
            block = tuple(words[at - self.block:at])
            skip = skips(block, longest)
            if not skip:
                items = self.buckets[block].get(tuple(words[at - self.size:at]))
                if items:
                    yield at - self.size, items
                skip = 1
            at += skip


def build_searches(items: Iterable[tuple[str | None, str | None]]) -> list[PatternSearch]:
    """One search per pattern length of the items (id, text)."""
    patterns: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = plain_words(text)
        size = min(WINDOW, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            patterns[size][tuple(words[start:start + size])].add(item_id)
    return [PatternSearch(found, size) for size, found in sorted(patterns.items())]


def search_text(searches: list[PatternSearch], text: str | None
                ) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, the hit stretches of words in order, and the items."""
    words = plain_words(text)
    found = sorted((start, start + search.size, items)
                   for search in searches for start, items in map(tuple, search.find(words)))
    hits: list[tuple[int, int]] = []
    for start, end, _ in found:
        if hits and start <= hits[-1][1]:
            hits[-1] = (hits[-1][0], max(end, hits[-1][1]))
        else:
            hits.append((start, end))
    return len(words), hits, set().union(*(items for *_, items in found)) - {None}


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (stretches of words inside any
    occurrence of a pattern) and ``items`` (their ids as strings, sorted).

    ``benchmark`` has ``item_id`` and ``text``.  Its patterns go to every
    worker, so about ``max_bytes`` of its texts at a time: a larger benchmark is
    searched in parts, each against all documents, and what further parts find
    is joined to the texts.  Null texts have no words; an item without an id
    hits but is not listed; items of one id are one item.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // max_bytes))
    dealt = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = _searched(docs, items.filter(dealt == 0).collect())
    if parts == 1:
        return found
    key = [F.sha2("text", 256).alias("digest"), F.length("text").alias("length")]
    # Of further parts only the texts with a hit are kept, once each.
    further = reduce(DataFrame.union, (
        _searched(docs.select("text"), items.filter(dealt == part).collect()).filter(F.size("hits") > 0)
        .select(*key, F.struct("hits", "items").alias("found")).dropDuplicates(["digest", "length"])
        for part in range(1, parts)))
    by_text = further.groupBy("digest", "length").agg(F.collect_list("found").alias("found"))
    joined = (found.select(F.struct(*found.columns).alias("row"), *key)
              .join(by_text, ["digest", "length"], "left"))
    none = F.coalesce("found", F.array().cast(f"array<struct<hits:{_STRETCHES},items:array<string>>>"))
    hits = F.array_sort(F.concat("row.hits", F.flatten(none["hits"])))
    names = F.array_sort(F.array_distinct(F.concat("row.items", F.flatten(none["items"]))))
    return joined.select(*(F.col("row")[c].alias(c) for c in docs.columns), "row.n_words",
                         _merged(hits).alias("hits"), names.alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` per
    document; contaminated are those with at least 5% of their words hit."""
    hits = benchmark_hits(docs.select("doc_id", "text"), benchmark, max_bytes)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x["stop"] - x["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`contamination` marks."""
    hits = benchmark_hits(docs.withColumnsRenamed({c: f"doc_{i}" for i, c in enumerate(docs.columns)
                                                   if c != "text"}), benchmark)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda a, x: a + x["stop"] - x["start"])
    kept = hits.filter((n_hit == 0) | (20 * n_hit < F.col("n_words")))
    return kept.select(*(F.col(c if c == "text" else f"doc_{i}").alias(c)
                         for i, c in enumerate(docs.columns)))


@lru_cache(maxsize=1)
def _shared_searches(items: Broadcast) -> list[PatternSearch]:
    """The tables for broadcast items, built once for all tasks of a worker process."""
    return build_searches(items.value)


def _searched(docs: DataFrame, items: list) -> DataFrame:
    patterns = docs.sparkSession.sparkContext.broadcast([tuple(item) for item in items])
    names = docs.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _shared_searches(patterns)
        for batch in batches:
            found = [search_text(searches, text.as_py()) for text in batch.column("text")]
            n_words, hits, items = zip(*found) if found else ((), (), ())
            stretches = pa.array([[{"start": a, "stop": b} for a, b in x] for x in hits],
                                 pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n_words, pa.int64()), stretches,
                 pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                [*names, "n_words", "hits", "items"])

    found = StructType.fromDDL(f"n_words long, hits {_STRETCHES}, items array<string>")
    return docs.mapInArrow(search, StructType(docs.schema.fields + found.fields))


def _merged(hits: Column) -> Column:
    """Stretches sorted by start, with overlapping ones joined."""
    def add(done: Column, hit: Column) -> Column:
        apart = (F.size(done) == 0) | (hit["start"] > F.get(done, F.size(done) - 1)["stop"])
        longer = F.struct(F.get(done, F.size(done) - 1)["start"].alias("start"),
                          F.greatest(F.get(done, F.size(done) - 1)["stop"], hit["stop"]).alias("stop"))
        return F.when(apart, F.concat(done, F.array(hit))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer)))
    return F.aggregate(hits, F.array().cast(_STRETCHES), add)
