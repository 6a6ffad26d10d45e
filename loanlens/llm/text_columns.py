"""Column expressions on whole texts and arrays, for plans without Python code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"

# Runs of letters and digits.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where lambdas inside ``use`` read it for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def without(text: Column, characters: str) -> Column:
    """The text without the characters of a regular expression's character class."""
    return F.regexp_replace(text, f"[{characters}]+", "")


def count_words(text: Column, word: str = WORD) -> Column:
    """Number of runs that match ``word``, which is one negated class with a plus; 0 for NULL."""
    separators = word.replace("[^", "[", 1)
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, word, "x"), separators, "")), F.lit(0)).cast("bigint")


def split_words(text: Column, word: str = WORD) -> Column:
    """All words of a text in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), word.replace("[^", "[", 1), -1), "")
