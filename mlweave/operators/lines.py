"""Counting text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_matching_lines(lines: DataFrame, needles: dict[str, str],
                         value_col: str = "value") -> DataFrame:
    """One row: ``n_lines`` and, per output name, the lines containing its
    substring (case-sensitive, code point by code point).  One pass."""
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(F.col(value_col).contains(needle)).alias(name)
             for name, needle in needles.items()]
    return lines.agg(*aggs)
