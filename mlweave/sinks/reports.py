"""Plain-text reports written as distributed text files.

Lines are ordered by an explicit sort key, so a header comes first and rows
follow in key order across the part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def number_text(col: Column) -> Column:
    """A double as Java prints it (``1.0``, ``1.0E-4``)."""
    return col.cast("double").cast("string")


def vector_text(arr: Column) -> Column:
    """A double array in the ``[1.0,2.0]`` vector form."""
    return F.concat(F.lit("["), F.array_join(
        F.transform(arr, lambda x: x.cast("string")), ","), F.lit("]"))


def write_lines(lines: DataFrame, path: str, order: list[str]) -> None:
    """Write the ``line`` column as text, sorted by ``order``."""
    lines.orderBy(*order).select("line").write.text(path)


def write_counted_report(rows: DataFrame, line: Column, path: str,
                         header_label: str, order: list[str]) -> None:
    """Write '<header_label> = <row count>' and then one line per row.

    The count is computed in the same plan as the lines.
    """
    body = rows.select(F.lit(1).alias("_part"), *[F.col(c) for c in order],
                       line.alias("line"))
    header = rows.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(0).alias("_part"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order],
        F.concat(F.lit(f"{header_label} = "), F.col("_n").cast("string"))
        .alias("line"))
    write_lines(header.unionByName(body), path, ["_part", *order])


def prediction_line(label: Column, prediction: Column) -> Column:
    """``model.predict(<label>)--><prediction>``."""
    return F.concat(F.lit("model.predict("), number_text(label),
                    F.lit(")-->"), number_text(prediction))
