"""Vector helpers for ``pyspark.ml`` inputs and outputs."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def dense_vector(arr: Column) -> Column:
    """A dense ml vector from an array of doubles."""
    return array_to_vector(arr)


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """A sparse ml vector from a width and 0-based strictly increasing
    ``indices`` with their ``values``.

    Spark reads and writes the vector type as JSON inside the JVM, so the cost
    grows with the row's non-zeros, whatever the width.
    """
    parts = F.struct(F.lit(0).cast("tinyint").alias("type"),
                     size.cast("int").alias("size"), indices.alias("indices"),
                     values.alias("values"))
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(parts.alias("vector"))), schema)["vector"]


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0),
                       lambda acc, x: acc + x)
