"""Table writes that are safe to repeat."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return [s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p)]


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if it was never written."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_once(df: DataFrame, path: str, key: list[str],
                range_col: str | None = None) -> int:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    Re-running with the same input appends nothing.  With ``range_col`` (a
    key column that grows with arrival, such as a line id), the existing
    table is first filtered to the new rows' range of that column; rows are
    written sorted by it, so Parquet statistics let the scan skip older
    files instead of reading the whole history.  Returns the number of rows
    appended.
    """
    spark = df.sparkSession
    incoming = df.persist()
    new_rows = None
    try:
        existing = read_if_exists(spark, path)
        if existing is not None and range_col:
            lo, hi = incoming.agg(F.min(range_col), F.max(range_col)).first()
            if lo is None:
                return 0
            existing = existing.where(F.col(range_col).between(lo, hi))
        fresh = incoming if existing is None else incoming.join(
            existing.select(*key), key, "left_anti")
        fresh = fresh.select(*df.columns)
        if range_col:
            fresh = fresh.sortWithinPartitions(range_col)
        new_rows = fresh.persist()
        n = new_rows.count()
        if n or existing is None:
            new_rows.write.mode("append").parquet(path)
        return n
    finally:
        if new_rows is not None:
            new_rows.unpersist()
        incoming.unpersist()


# Versioned tables: every write goes to a new folder
# ``<root>/v<version>-<unique suffix>`` and readers take the newest complete
# one, so replacing a table never deletes files, and a repeated write of the
# same version (a replayed batch) only adds an equal copy.

def _version_of(name: str) -> int | None:
    if not name.startswith("v") or "-" not in name:
        return None
    try:
        return int(name[1:name.index("-")])
    except ValueError:
        return None


def complete_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, path) of every completely written version under ``root``."""
    out = []
    for name in list_children(spark, root):
        v = _version_of(name)
        if v is not None and "_SUCCESS" in list_children(spark, f"{root}/{name}"):
            out.append((v, f"{root}/{name}"))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str,
                        before: int | None = None) -> str | None:
    """Path of the newest complete version (optionally older than
    ``before``), or None."""
    versions = [(v, p) for v, p in complete_versions(spark, root)
                if before is None or v < before]
    return versions[-1][1] if versions else None


def write_version(df: DataFrame, root: str, version: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; without a
    version number, one past the newest.  Returns the folder written."""
    if version is None:
        existing = complete_versions(df.sparkSession, root)
        version = existing[-1][0] + 1 if existing else 0
    path = f"{root.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return path


# A stream that starts from a new checkpoint numbers its batches from 0 again.
# Each checkpoint therefore writes under a folder of its own,
# ``<root>/run<number>-<unique suffix>``, whose name it keeps beside its own
# files, and readers take the newest run.

def run_roots(spark: SparkSession, root: str) -> list[str]:
    """The folders of all runs under ``root``, oldest first."""
    return [f"{root}/{name}" for name in sorted(list_children(spark, root))
            if name.startswith("run")]


def run_root(spark: SparkSession, root: str, checkpoint: str) -> tuple[str, bool]:
    """The folder that the stream with this checkpoint writes under, and
    whether it is new."""
    marker = f"{checkpoint}/run_folder"
    if path_exists(spark, marker):
        return f"{root}/{spark.read.text(marker).first()[0]}", False
    name = f"run{len(run_roots(spark, root)):09d}-{uuid.uuid4().hex[:8]}"
    return f"{root}/{name}", True


def keep_run_root(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Note the run folder beside the checkpoint's own files."""
    spark.createDataFrame([(path.rsplit("/", 1)[1],)], "name string") \
        .coalesce(1).write.text(f"{checkpoint}/run_folder")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(path)
