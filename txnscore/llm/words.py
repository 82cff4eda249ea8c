"""Words of a text as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column) -> Column:
    """The text cut at every ASCII white-space character, empty strings included.

    Splitting at a plain character is several times faster than at a pattern,
    so the other white-space characters become blanks first.
    """
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")
