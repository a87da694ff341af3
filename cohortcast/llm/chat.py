"""Chat logs as training texts, with logged snapshots of a conversation collapsed.

A chat service often logs the whole conversation again after every turn, so
most logged conversations are the beginning of a longer one.  Each
conversation gets a rolling hash per turn, which stands for all turns up to
it.  A conversation whose last hash occurs inside a longer conversation is a
snapshot of that one and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START, END = "<|im_start|>", "<|im_end|>"
_PREFIX = ["n_turns", "hash_1", "hash_2"]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, hash_1, hash_2, last)``: one row per turn, with the
    hash of the conversation up to that turn.

    The rolling hash is the exclusive or of one hash per turn and position,
    kept twice with different seeds (128 bits), so it runs as a window of
    constant state.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "turn_hash")
    numbered = (turns.select("conv_id", "turn", _turn_hash().alias("turn_hash")).distinct()
                .withColumn("n_turns", F.row_number().over(in_order))
                .withColumn("last", F.lead("turn_hash").over(in_order).isNull()))
    rolling = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return numbered.select(
        "conv_id", "n_turns",
        F.bit_xor(F.xxhash64("n_turns", "turn_hash")).over(rolling).alias("hash_1"),
        F.bit_xor(F.xxhash64("turn_hash", "n_turns", F.lit("second"))).over(rolling)
        .alias("hash_2"),
        "last")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies)``: the conversations that begin no longer
    one.  Of equal conversations the lowest id stays; ``copies`` counts them."""
    prefixes = turn_prefixes(turns)
    whole = (prefixes.filter("last").groupBy(*_PREFIX)
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")))
    begun = prefixes.filter("NOT last").select(*_PREFIX).distinct()
    return whole.join(begun, _PREFIX, "left_anti").select("conv_id", "n_turns", "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, copies, text)``: each maximal conversation as one
    text of ``<|im_start|>role``, the turn's text and ``<|im_end|>``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns go by number, null first; rows that share one go by
    a hash of their content; repeated rows count once.  A null role is
    ``user``, a null text is empty.  Rows without a conversation id belong to
    no conversation and are left out.  Markers inside a text or role get a space after
    their first character, so they cannot end a turn.
    """
    turns = turns.select("conv_id", "turn", "role", "text").filter("conv_id IS NOT NULL")
    kept = maximal_conversations(turns)
    said = F.struct("turn", _turn_hash().alias("turn_hash"), _rendered().alias("said"))
    texts = (turns.join(kept.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.sort_array(F.collect_set(said)).alias("turns"))
             .select("conv_id", F.array_join("turns.said", "\n").alias("text")))
    return kept.join(texts, "conv_id")


def _role() -> Column:
    return F.coalesce("role", F.lit("user"))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _turn_hash() -> Column:
    return F.md5(F.concat(F.length(_role()).cast("string"), F.lit(":"), _role(), _text()))


def _rendered() -> Column:
    role, text = _role(), _text()
    for marker in (START, END):
        role, text = (F.replace(x, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}")) for x in (role, text))
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))
