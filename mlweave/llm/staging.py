"""Cutting lineage: write an intermediate table once to the shared work
folder and go on from the written copy, which survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mlweave.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it
    back.  Every call uses a folder of its own."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
