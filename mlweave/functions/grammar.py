"""Number grammar shared by the line parsers.

Patterns are anchored with ``\\A`` and ``\\z`` rather than ``^`` and ``$``:
Java's ``$`` also matches before a final line terminator, which would let a
line ending in a carriage return pass as valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer: optional sign, ASCII digits.
INTEGER = r"[+-]?[0-9]+"
# Plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
# Decimal with optional exponent; NaN and infinity are not in the grammar.
DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# Non-negative integer in digits.
COUNT = r"[0-9]+"


def full(pattern: str) -> str:
    """Anchor a pattern so that it must match the whole string."""
    return rf"\A(?:{pattern})\z"


def matches(col: Column, pattern: str) -> Column:
    """True when the whole of ``col`` matches ``pattern``."""
    return col.rlike(full(pattern))


def list_pattern(pattern: str, sep: str = " ") -> str:
    """A pattern for one or more ``pattern`` fields joined by ``sep``.

    Matching a whole line against it checks every field of the split line at
    once, with no per-field lambda, so the check stays in generated code.
    """
    return rf"(?:{pattern})(?:{sep}(?:{pattern}))*"


def all_fields_match(text: Column, pattern: str, sep: str = " ") -> Column:
    """True when ``text`` split at ``sep`` has only fields matching
    ``pattern`` (an empty text has one empty field, which fails)."""
    return matches(text, list_pattern(pattern, sep))


def split_fields(col: Column, sep: str) -> Column:
    """Split at every literal ``sep`` and drop trailing empty fields.

    This is the field list a Java ``String.split`` gives: empty fields inside
    the line are kept, empty fields at its end are dropped, and a line of
    separators only has no fields.  ``sep`` is a regular expression.
    """
    parts = F.split(col, sep, -1)
    last = F.array_max(F.transform(
        parts, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(F.lit(0))))
    return F.slice(parts, 1, F.coalesce(last, F.lit(0)))


def to_doubles(arr: Column) -> Column:
    """Cast a string array whose elements passed the grammar to doubles."""
    return arr.try_cast("array<double>")


def usual_width(df, key: str, width_col: str):
    """Per ``key``, the width most rows have; ties go to the smaller width.

    Returns a small DataFrame ``(key, width)`` with one row per key.
    """
    from pyspark.sql import Window
    counts = df.groupBy(key, width_col).count()
    w = Window.partitionBy(key).orderBy(F.desc("count"), F.asc(width_col))
    return (counts.withColumn("_r", F.row_number().over(w))
            .where("_r = 1").select(key, F.col(width_col).alias("width")))
