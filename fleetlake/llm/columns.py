"""Column expressions for whole texts, evaluated inside Spark."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def free_name(name: str, taken: list[str]) -> str:
    """``name``, lengthened until no column of ``taken`` has it (case does not tell names apart)."""
    while name.lower() in map(str.lower, taken):
        name += "_"
    return name


def whole_text(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first and without overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def is_finite(number: Column) -> Column:
    """True for a number that is not null, not NaN and not infinite."""
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
