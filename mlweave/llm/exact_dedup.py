"""Exact deduplication of texts, with the frequent ones split off.

Texts are equal when they are the same after all white space (space, tab to
carriage return) is deleted.  A Misra-Gries summary (Spark's frequent-items
sketch, ``approx_top_k``) finds the digests that many rows share.  Their exact
sizes and winners, at most ``frequent`` rows, are broadcast, so rows of huge
groups are settled where they are read.  All other rows are grouped by an
ordinary shuffle, in which no group can hold more than about one row in
``frequent`` of the table.

Of equal texts the row with the most code points stays, then the one with the
smallest id; a null id comes after all others.  Null texts count as empty, and
empty texts are equal to each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from mlweave.llm.staging import staged
from mlweave.tables import load

FREQUENT = 256
TRACKED = 4096


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space, as lowercase hex."""
    solid = F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")
    return F.sha2(solid.cast("binary"), 256)


def _order(points: str, id_col: str) -> Column:
    return F.struct((-F.col(points)).alias("less"), F.col(id_col).isNull().alias("no_id"),
                    F.col(id_col).alias("id"))


def _frequent_groups(rows: DataFrame, frequent: int) -> DataFrame:
    """Exact size and winner of the digests that the sketch finds frequent:
    ``digest, size, winner``, at most ``frequent`` rows."""
    found = rows.agg(F.expr(
        f"approx_top_k(xxhash64(digest), {frequent}, {max(TRACKED, 2 * frequent)})")
        .alias("top")).select(F.explode("top").alias("t")).select("t.*")
    keys = found.where("count > 1").select(F.col("item").alias("key"))
    return (rows.join(F.broadcast(keys), F.xxhash64("digest") == F.col("key"), "left_semi")
            .groupBy("digest")
            .agg(F.count("*").alias("size"), F.min(_order("points", "id")).alias("winner")))


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``, dropped ones too: ``doc_id, keep_id,
    group_size, kept, text_sha256``.  Other columns of ``docs`` are ignored.

    Rows that repeat an id along with its text are the same document, and all
    of them are kept or none.
    """
    rows = staged(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("points")),
        "digests")
    hot = staged(_frequent_groups(rows, frequent), "frequent")
    many = rows.join(F.broadcast(hot), "digest").select(
        "id", F.col("winner.id").alias("keep_id"), "size", "digest")
    group = Window.partitionBy("digest")
    first = group.orderBy(_order("points", "id"))
    few = rows.join(F.broadcast(hot.select("digest")), "digest", "left_anti").select(
        "id", F.first("id").over(first).alias("keep_id"),
        F.count("*").over(group).alias("size"), "digest")
    return many.unionByName(few).select(
        F.col("id").alias("doc_id"), "keep_id", F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """The rows of ``docs`` that stay, one for each group of equal texts,
    with all their columns."""
    rows = staged(docs.select(
        F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("points")),
        "digests")
    hot = staged(_frequent_groups(rows, frequent), "frequent").select(
        "digest", "winner")
    # The rows travel as one column, so their own columns may have any names.
    marked = docs.select(
        F.struct("*").alias("row"), text_digest(F.col(text_col)).alias("digest"),
        F.struct((-F.char_length(F.coalesce(F.col(text_col), F.lit("")))).alias("less"),
                 F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id")).alias("order"))
    # Losers of frequent groups go before the shuffle; winners and all others
    # meet their equals in it.
    open_rows = (marked.join(F.broadcast(hot), "digest", "left")
                 .where("winner is null or winner = `order`"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("order"))
    return open_rows.withColumn("place", place).where("place = 1").select("row.*")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts in the whole ``documents`` table, to see what a
    corpus holds several times and which copy to keep."""
    return duplicate_report(load(spark, source_dir, "documents"))
