"""A training mix of sources in set proportions.

Every source gets a target number of words.  The mix is a sequence of equal
slots; the golden ratio's multiples, modulo 1, run evenly through the unit
interval, and where a slot's point falls among the sources' cumulative shares
says whose slot it is.  A source's documents, in shuffled order, are cut into
blocks of the same number of words, and its slots take the blocks in turn,
starting over when they are used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast.llm.text import whole_rows, word_count
from cohortcast.operators.indexing import dense_index
from cohortcast.session import materialize

GOLDEN = (math.sqrt(5) - 1) / 2
MAX_REPEATS = 3
#: A source's documents are dealt into so many parts for running sums.
PARTS = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``place`` and ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    all words by weight.  No target exceeds ``MAX_REPEATS`` times its source's
    size; what is over goes to the others by weight.
    """
    placed = dense_index(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1))
    placed = materialize(placed.withColumn("weight", weight.cast("double")), "sources")
    most = F.lit(float(MAX_REPEATS)) * F.col("source_size")
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    per_weight = 0.0
    while True:  # sources at their limit only become more, so this ends
        full = most <= per_weight * F.col("weight")
        capped, open_weight = placed.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (total - (capped or 0.0)) / open_weight if open_weight else per_weight
        if following <= per_weight * (1 + 1e-12):
            break
        per_weight = following
    return placed.withColumn("target", F.least(most, per_weight * F.col("weight"))).drop("weight")


def shuffled_places(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``begins``: how many words of its source stand before a
    document in shuffled order.  Sums run within parts of a source, then over
    the parts, so a source of any size is spread over many tasks."""
    dealt = docs.withColumn("shuffled", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn(
        "part", F.pmod("shuffled", F.lit(PARTS)))
    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("place", "part").agg(F.sum("size").alias("part_size"))
             .select("place", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0))
                     .alias("part_begins")))
    within = (Window.partitionBy("place", "part").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("in_part", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(parts, ["place", "part"])
            .withColumn("begins", F.col("part_begins") + F.col("in_part"))
            .drop("shuffled", "part", "part_begins", "in_part"))


def slots(targets: DataFrame, block: int) -> DataFrame:
    """``(place, turn, slot)`` for every slot of the mix: whose it is, which of
    the source's slots, from 0, and which of all.

    Ranks are counted within stretches of the sequence, then over the
    stretches.  The last block of every round through a source may be short, so
    a source needs as many slots as its rounds have blocks.  One that the
    sequence leaves a few slots short gets them at the end.
    """
    spark = targets.sparkSession
    words, size = F.round("target"), F.col("source_size")
    rounds = F.floor(words / size)
    needed = rounds * F.ceil(size / block) + F.ceil((words - rounds * size) / block)
    targets = targets.filter("target > 0").select("place", needed.alias("needed")).filter("needed > 0")
    n, n_sources = targets.agg(F.coalesce(F.sum("needed"), F.lit(0)), F.count(F.lit(1))).first()
    # Shares as stretches of the unit interval, found through equal cells.
    cells = max(1, 4 * n_sources)
    order = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.least(F.sum("needed").over(order) / (n or 1), F.lit(1.0))
    shares = (targets.withColumn("to", ends)
              .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("place")), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * cells),
                                                       F.floor(F.col("to") * cells)))))
    points = (spark.range(n).withColumn("point", F.col("id") * F.lit(GOLDEN) % 1)
              .withColumn("cell", F.floor(F.col("point") * cells)))
    dealt = (points.join(shares, "cell").filter("point >= from AND point < to")
             .select("place", "id", F.floor(F.col("id") / 65536).alias("stretch")))
    before = Window.partitionBy("place").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = dealt.groupBy("place", "stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "place", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = (dealt.withColumn("turn", F.row_number().over(
        Window.partitionBy("place", "stretch").orderBy("id")) - 1)
        .join(stretches, ["place", "stretch"]).select("place", (F.col("earlier") + F.col("turn")).alias("turn"),
                                                         F.col("id").alias("slot")))
    got = dealt.groupBy("place").agg(F.count(F.lit(1)).alias("got"))
    closing = (targets.join(got, "place", "left").withColumn("got", F.coalesce("got", F.lit(0)))
               .filter("got < needed")
               .select("place", "got", F.explode(F.sequence("got", F.col("needed") - 1)).alias("turn"))
               .select("place", "turn", (n + F.col("turn") - F.col("got")).alias("slot")))
    return ranked.union(closing)


def mix_sources(docs: DataFrame, block: int | None = None, seed: int = 1) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, first_slot)`` per document: its
    words, those of its source, the source's target, how many of the document's
    words the mix takes, repeats counted, and the slot of the mix that takes the
    first of them (null when none does).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``block`` is the number of words in a slot, by default a
    20,000th of all, from 1 to 4096.  The last slot of a source is cut at its
    target.  Null texts have no words; a null source is a source; equal rows
    each take their own share.  A rerun takes the same words.
    """
    sized = materialize(docs.select(F.col("doc_id"), F.col("source"),
                                    word_count(F.col("text")).alias("size")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = materialize(sources, "targets")
    all_words = sources.agg(F.sum("source_size")).first()[0] or 0
    block = block or min(4096, max(1, all_words // 20_000))
    placed = materialize(shuffled_places(
        sized.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select("doc_id", "size", "place", "source_size", "target"), seed), "places")

    # How often the mix takes each block, and how far the cut slot reaches.
    begins, length = F.col("block") * block, F.least(F.lit(block), F.col("source_size") - F.col("block") * block)
    round_slots = F.ceil(F.col("source_size") / block)
    left = (F.round("target") - F.floor(F.col("turn") / round_slots) * F.col("source_size") - begins)
    used = (slots(sources, block).join(sources, "place")
            .withColumn("block", F.col("turn") % round_slots)
            .select("place", "block", "slot", left.alias("left"), length.alias("length"))
            .filter("left > 0").groupBy("place", "block")
            .agg(F.sum(F.when(F.col("left") >= F.col("length"), 1).otherwise(0)).alias("whole"),
                 F.max(F.when(F.col("left") < F.col("length"), F.col("left")).otherwise(0)).alias("cut"),
                 F.min("slot").alias("slot")))
    pieces = (placed.filter("size > 0").select(
        "place", "begins", "size", F.explode(F.sequence(
            F.floor(F.col("begins") / block),
            F.floor((F.col("begins") + F.col("size") - 1) / block))).alias("block"))
        .withColumn("from", F.greatest(F.col("begins") - F.col("block") * block, F.lit(0)))
        .withColumn("to", F.least(F.col("begins") + F.col("size") - F.col("block") * block, F.lit(block))))
    words = (F.col("whole") * (F.col("to") - F.col("from"))
             + F.greatest(F.least("to", "cut") - F.col("from"), F.lit(0))).cast("long")
    taken = (pieces.join(used, ["place", "block"]).withColumn("words", words)
             .groupBy("place", "begins").agg(F.sum("words").alias("taken"),
                                             F.min(F.when(F.col("words") > 0, F.col("slot"))).alias("first_slot"))
             .withColumn("filled", F.lit(True)))
    return (placed.withColumn("filled", F.col("size") > 0)
            .join(taken, ["place", "begins", "filled"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"))


def repeat_by_mix(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with every document as often as the mix takes its words, to the
    nearest whole number; rows without an id are left as they are."""
    times = (mix_sources(docs, **options).filter("doc_id IS NOT NULL")
             .select(F.col("doc_id").alias("taken_id"),
                     _times(F.col("taken"), F.col("size")).alias("times"))
             .groupBy("taken_id").agg(F.max("times").alias("times")))
    return (whole_rows(docs).join(times, F.col("row.doc_id") == F.col("taken_id"), "left")
            .select("row", F.explode(F.array_repeat(F.lit(1), F.coalesce("times", F.lit(1)))))
            .select("row.*"))


def _times(taken: Column, size: Column) -> Column:
    return F.coalesce(F.round(F.try_divide(taken, size)), F.lit(0)).cast("int")
