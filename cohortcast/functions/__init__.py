"""Column expressions shared by the operators; all run inside the JVM."""

from cohortcast.functions.lines import (
    compat_fields,
    is_blank_line,
    line_fields,
    nonempty_artists,
)
from cohortcast.functions.numeric import ratio

__all__ = [
    "compat_fields",
    "is_blank_line",
    "line_fields",
    "nonempty_artists",
    "ratio",
]
