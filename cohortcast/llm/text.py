"""Column expressions over whole texts that several operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the space and the ASCII controls from tab to carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it, also inside a lambda that runs per array element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; null for a null text."""
    for separator in SEPARATORS[1:]:
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_characters(text: Column, kind: str) -> Column:
    """How many characters of a text match ``kind``, a regular expression for one."""
    return (F.length(text) - F.length(F.regexp_replace(text, kind, ""))).cast("long")


def whole_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as one struct ``row``, so that its columns clash
    with none that a join adds."""
    return docs.select(F.struct(*docs.columns).alias("row"))


def word_count(text: Column) -> Column:
    """How many words a text has, as a long; 0 for a null text."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def total(numbers: Column) -> Column:
    """Sum of an array of whole numbers, as a long."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
