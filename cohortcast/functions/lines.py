"""Splitting of ragged song metadata lines ``song,artist,artist,...``.

Lines carry no quoting, so a plain split on commas is the whole grammar.  Two
readings exist:

* the job's own reading (``compat_fields``): trailing empty fields are
  dropped, inner empty fields are kept, and a line that is empty or only
  commas has no fields at all;
* the documented reading (``line_fields`` + ``nonempty_artists``): every field
  is kept by the split and empty artist fields are ignored afterwards.

Nothing is trimmed in either reading: a space belongs to the id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_fields(line: Column) -> Column:
    """All comma-separated fields of a line, trailing empty ones included."""
    return F.split(line, ",", -1)


def is_blank_line(line: Column) -> Column:
    """True for an empty line or a line of only commas."""
    return line.rlike("^,*$")


def compat_fields(line: Column) -> Column:
    """Fields with trailing empty ones removed; null for blank lines.

    ``'s,a,,'`` gives ``[s, a]``, ``'s,,a'`` gives ``[s, '', a]`` and ``'s'``
    gives ``[s]``.
    """
    stripped = F.regexp_replace(line, ",+$", "")
    return F.when(stripped != "", F.split(stripped, ",", -1))


def nonempty_artists(fields: Column) -> Column:
    """The artist fields (all but the first) that are not empty strings."""
    return F.filter(F.slice(fields, 2, F.size(fields)), lambda a: a != "")
