"""Text expressions that follow Unicode rules rather than ASCII ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s only matches ASCII white space unless UNICODE_CHARACTER_CLASS (?U) is on.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(c: Column) -> Column:
    """Strip leading and trailing Unicode white space (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True for NULL or text that is empty after Unicode trimming."""
    return c.isNull() | (unicode_trim(c) == "")


def prefix_before(c: Column, sep: str) -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` does not occur."""
    return F.substring_index(c, sep, 1)


def email_shape_ok(c: Column) -> Column:
    """Has an '@' and the part after the last '@' contains a dot (``a@b.`` passes)."""
    return c.contains("@") & F.substring_index(c, "@", -1).contains(".")


# A decimal number as text: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
INTEGER_TEXT = r"^[+-]?\d+$"


def decimal_text_to_double(c: Column) -> Column:
    """Parse decimal text to a double; anything else becomes NULL and never raises."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
