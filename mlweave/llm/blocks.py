"""Letting a few query vectors meet all vectors, block by block.

Vectors are dealt to blocks by their id, and every query is copied to every
block.  A task takes in one block, prepares it once and lets the queries stream
past it in batches, so it never holds more than a block and a batch, however many
vectors and queries there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CELLS = 1 << 21
"""Scores of vectors and queries that are held at once."""


def usable(df: DataFrame, *columns: str) -> DataFrame:
    """``id, vector`` and further columns, without rows that lack one of them or
    have an empty vector."""
    needed = ["id", *columns, "vector"]
    return df.select(*needed, F.size("vector").alias("width")).where(
        " and ".join(f"{c} is not null" for c in needed)).where("width > 0")


def part_count(vectors: int, block: int, cores: int) -> int:
    """Blocks of about ``block`` vectors, or fewer vectors while cores idle."""
    return max(-(-vectors // block), min(cores, -(-vectors // 256)), 1)


def _matrix(rows: pa.RecordBatch, width: int) -> np.ndarray:
    return rows["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Cut a sorted batch where width, part or kind of row changes."""
    keys = np.stack([np.asarray(batch[c]).astype(np.int64) for c in ("width", "part", "asks")])
    cuts = np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if hi > lo:
            width, part, asks = keys[:, lo]
            yield (int(width), int(part)), bool(asks), batch.slice(lo, hi - lo)


def meet(vectors: DataFrame, queries: DataFrame, parts: int, schema: str,
         prepare: Callable[[pa.RecordBatch, np.ndarray], Any],
         answer: Callable[[Any, pa.RecordBatch, np.ndarray], list[tuple]]) -> DataFrame:
    """Rows of longs that ``answer`` finds for every batch of queries and block.

    Both tables come from ``usable`` (queries may have further columns).
    ``prepare`` gets a block's rows, one for each id, and their vectors as a
    matrix; of rows that repeat an id the first by the other columns counts.
    Queries meet vectors of their own length only.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, block, step = None, [], None, 1
        for batch in batches:
            for found, asks, rows in _stretches(batch):
                if found != key:
                    key, held, block = found, [], None
                if not asks:
                    held.append(rows)
                    continue
                if held:
                    table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    ids = np.asarray(table["id"])
                    table = table.filter(pa.array(np.r_[True, ids[1:] != ids[:-1]]))
                    block, held = prepare(table, _matrix(table, key[0])), []
                    step = max(1, CELLS // table.num_rows)
                if block is None:
                    continue
                for at in range(0, rows.num_rows, step):
                    some = rows.slice(at, step)
                    out = answer(block, some, _matrix(some, key[0]))
                    if out:
                        yield pa.record_batch(
                            [pa.array(c, pa.int64()) for c in zip(*out, strict=True)], names=names)

    dealt = vectors.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts))) \
        .withColumn("asks", F.lit(False))
    copies = queries.withColumn("part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))).withColumn("asks", F.lit(True))
    return (dealt.unionByName(copies, allowMissingColumns=True)
            .repartition(parts, "width", "part")
            .sortWithinPartitions("width", "part", "asks",
                                  *[c for c in vectors.columns if c != "width"])
            .mapInArrow(run, schema))
