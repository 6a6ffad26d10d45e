"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that break line-oriented text tables: line feed, carriage return and \x01.
DELIMITER_CHARACTERS = "[\n\r\u0001]"


def drop_delimiters(c: str | Column) -> Column:
    """The text with every line feed, carriage return and \\x01 removed; NULL stays NULL."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, DELIMITER_CHARACTERS, "")
