"""Consecutive row ids without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_ids(df: DataFrame, order_col: str, id_col: str,
                    block_size: int = 1 << 20) -> DataFrame:
    """Add ``id_col`` = 0-based position of each row by ``order_col``.

    ``order_col`` must be unique.  Rows are cut into blocks of the order
    column's range; each block is numbered on its own, and a running total of
    earlier blocks' sizes is added.  Only the per-block counts (one row per
    block) are ordered globally, so no task sees more than one block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    sizes = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_block",
        (F.sum("_n").over(Window.orderBy("_block")
                          .rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    within = Window.partitionBy("_block").orderBy(order_col)
    return (blocked.join(offsets, "_block")
            .withColumn(id_col, F.coalesce(F.col("_offset"), F.lit(0))
                        + F.row_number().over(within) - 1)
            .drop("_block", "_offset"))


def global_rank(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order`` (which
    must break all ties), without sorting everything in one task.

    The rows are range-partitioned and sorted by ``order``; each row's
    position within its partition comes from a monotonically increasing id,
    and each partition's offset from a running total of the partition
    sizes (one small row per partition).  The sorted table is checkpointed
    so both uses see the same evaluation.
    """
    from mlweave.session import work_root
    work_root(df.sparkSession)
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint())
    part = F.shiftright(F.col("_mid"), 33)
    sizes = sorted_rows.groupBy(part.alias("_p")).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (sorted_rows.withColumn("_p", part).join(offsets, "_p")
            .withColumn(rank_col, (F.col("_offset") + F.col("_mid")
                                   - F.col("_first") + 1))
            .drop("_p", "_mid", "_first", "_offset"))
