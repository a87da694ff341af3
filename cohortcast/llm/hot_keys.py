"""Joins in which a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The rows of one key meet their fact in so many places.
PARTS = 64


def join_fact(rows: DataFrame, facts: DataFrame, key: str, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``facts``, which has one row per ``key``.

    The rows of a key are dealt by their column ``by`` into ``PARTS`` parts.
    Only one row for each part that occurs meets the fact by key alone, so no
    task gets all rows of a key.  ``how`` is ``inner`` or ``left``; rows with a
    null key find no fact.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(PARTS)).cast("int"))
    told = dealt.select(key, "part").distinct().join(facts, key)
    return dealt.join(told, [key, "part"], how).drop("part")
