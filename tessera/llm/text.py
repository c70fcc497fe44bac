"""Text statistics as native column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. NULL text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words.
SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order, as an array of strings."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACE[1:], " " * (len(SPACE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_characters(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are among ``characters``."""
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def has_word(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE)) != ""
