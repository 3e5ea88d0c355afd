"""Comma-separated rating lines: ``user,movie,rating``.

A line is valid when, after dropping trailing empty fields, it has exactly three
fields: user and movie are integers (optional sign, ASCII digits) and the rating
is a plain decimal.  Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.functions import grammar as G


def classify(lines: DataFrame) -> DataFrame:
    """All lines with their fields and a ``reason`` (null if valid): line_id,
    file_name, value, reason, user_id, movie_id, rating."""
    f = F.col("_f")
    typed = [F.get(f, i).try_cast(t) for i, t in enumerate(("bigint", "bigint", "double"))]
    numbers = (G.matches(F.get(f, 0), G.INTEGER) & G.matches(F.get(f, 1), G.INTEGER)
               & G.matches(F.get(f, 2), G.PLAIN_DECIMAL)
               & typed[0].isNotNull() & typed[1].isNotNull())
    reason = (F.when(F.col("value") == "", F.lit("empty"))
              .when(F.size(f) != 3, F.lit("field_count"))
              .when(~F.coalesce(numbers, F.lit(False)), F.lit("bad_number")))
    staged = lines.select("line_id", "file_name", "value",
                          G.split_fields(F.col("value"), ",").alias("_f")) \
        .withColumn("reason", reason)
    return staged.select("line_id", "file_name", "value", "reason", *[
        F.when(F.col("reason").isNull(), column).alias(name)
        for name, column in zip(("user_id", "movie_id", "rating"), typed, strict=True)])
