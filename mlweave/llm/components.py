"""Connected components of a link table, by repeated contraction.

Every vertex moves to the neighbour (or itself) with the smallest hashed id,
links are rewritten between the places moved to, and the loops fall away.  The
hash makes long chains shrink by a constant share in each round, so a few
rounds suffice whatever the order of the ids.  Each round is a handful of
joins on id columns; no link or component passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mlweave.llm.staging import staged


def _rank(column: str):
    return F.struct(F.xxhash64(column).alias("h"), F.col(column).alias("v"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked vertex.

    ``links`` has two long columns ``a`` and ``b``; direction and repeats do
    not matter, and rows with a null or equal ends are ignored.  Returns
    ``id`` and ``component_id``, the smallest id of the component.
    """
    links = staged(links.select("a", "b").where("a <> b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        moves = staged(
            both.groupBy("a").agg(F.min(_rank("b")).alias("best"))
            .select(F.col("a").alias("at"),
                    F.least(_rank("a"), "best")["v"].alias("to")), "moves")
        if labels is None:
            labels = moves.select(F.col("at").alias("id"), F.col("to").alias("label"))
        else:
            labels = staged(
                labels.join(moves, labels["label"] == moves["at"], "left")
                .select("id", F.coalesce("to", "label").alias("label")), "labels")
        left = moves.select(F.col("at").alias("a"), F.col("to").alias("x"))
        right = moves.select(F.col("at").alias("b"), F.col("to").alias("y"))
        links = staged(
            links.join(left, "a").join(right, "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .distinct(), "links")
    if labels is None:
        return links.selectExpr("a as id", "b as component_id")
    roots = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    return labels.join(roots, "label").select("id", "component_id")
