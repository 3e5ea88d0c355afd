"""Reproducible train/test splits that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlweave.functions.hashing import in_test
from mlweave.operators.current import current_ratings


def mark_test(df: DataFrame, keys: list[str], fraction: float,
              seed: int | None) -> DataFrame:
    """Add ``in_test``: a row is in the test part with probability
    ``fraction``, decided by a hash of its key columns and the seed."""
    return df.withColumn("in_test", in_test(seed, fraction, *keys))


def ratings_split(ratings: DataFrame, fraction: float = 0.4,
                  seed: int = 11) -> DataFrame:
    """Current pairs with ``in_test`` (user_id, movie_id, rating, in_test)."""
    cur = current_ratings(ratings).select("user_id", "movie_id", "rating")
    return mark_test(cur, ["user_id", "movie_id"], fraction, seed)


def write_split(split: DataFrame, out_dir: str) -> DataFrame:
    """Write the marked pairs in one pass, partitioned by ``in_test``: the
    training part is the table ``<out_dir>/in_test=false`` and the test part
    ``<out_dir>/in_test=true``.  Returns all pairs read back, in the
    original column order."""
    split.write.partitionBy("in_test").parquet(out_dir)
    back = split.sparkSession.read.parquet(out_dir)
    return back.withColumn("in_test", F.col("in_test").cast("boolean")) \
        .select(*split.columns)


def split_part(spark, out_dir: str, test: bool) -> DataFrame:
    """One part written by :func:`write_split` as a table of its own."""
    return spark.read.parquet(f"{out_dir}/in_test={'true' if test else 'false'}")
