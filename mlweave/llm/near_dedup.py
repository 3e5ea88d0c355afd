"""Near-duplicate documents: sketches find families, full sets decide.

1. Every whole text becomes its set of word shingles and a fast similarity
   sketch; documents with the same set are one class from here on.
2. Runs of sketch coordinates are hashed to band keys.  The classes that share
   a key, directly or through others, form a family.  Bands are as long as the
   threshold allows with a chance of at most ``MISS`` to overlook a pair.
3. Within a family all pairs are compared on their full sets, block against
   block, so that no task holds more than two blocks of a family however
   large it is.  Tasks only return the links that join something new.
4. Links make components; the smallest id of each is the document that stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.llm.components import connected_components
from mlweave.llm.shingles import mix, shingle_sets
from mlweave.llm.similarity_sketch import band_keys, sketches
from mlweave.llm.staging import staged
from mlweave.tables import load

COORDINATES = 256
MISS = 1e-8
BLOCK_DOCS = 128
BLOCK_SHINGLES = 1 << 19
_SLICE_BYTES = 2 << 20


def band_rows(threshold: float, coordinates: int = COORDINATES) -> int:
    """The longest bands that miss a pair at the threshold with a chance of
    at most ``MISS``."""
    rows = 1
    while (1 - threshold ** (rows + 1)) ** (coordinates // (rows + 1)) <= MISS:
        rows += 1
    return rows


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few megabytes of text each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0))
    block = np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def _signatures(width: int, rows: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.int64()),
                        ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _slices(b)):
            flat, bounds = shingle_sets(part["text"], width)
            keys = band_keys(sketches(flat, bounds, COORDINATES), rows)
            sums = [np.r_[np.uint64(0), np.cumsum(mix(flat, seed=s))][bounds]
                    for s in (11, 12)]
            digest = np.stack([np.diff(x) for x in sums], axis=1)
            count = len(keys)
            yield pa.record_batch([
                part["id"], pa.array(np.diff(bounds)),
                pa.array([row.tobytes() for row in digest], pa.binary()),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(count + 1) * keys.shape[1], pa.int32()),
                    pa.array(keys.view(np.int64).ravel()))], schema=schema)
    return run


def _full_sets(width: int):
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.int64()), ("members", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in _slices(b)):
            flat, bounds = shingle_sets(part["text"], width)
            yield pa.record_batch([
                part["id"], pa.array(np.diff(bounds)),
                pa.array([flat[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)],
                         pa.binary())], schema=schema)
    return run


def spanning_links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray],
                   percent: int) -> list[tuple[int, int]]:
    """Links that join the sets with ``100 * common >= percent * union``.

    ``sides`` tells the two blocks apart: sets are compared across them, or
    with all others where there is only one.  Returns as few links as connect
    what belongs together.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    root = np.arange(len(sets))
    one_side = len(np.unique(sides)) == 1
    marked = np.zeros(int(codes.max()) + 1, dtype=np.int32)
    split = 1 if one_side else int(np.searchsorted(sides, sides[-1]))
    links = []
    for k in range(len(sets) if one_side else split):
        own = codes[starts[k]:starts[k] + sizes[k]]
        first = k + 1 if one_side else split
        if first == len(sets):
            break
        marked[own] = 1
        common = np.add.reduceat(marked[codes[starts[first]:]], starts[first:] - starts[first])
        marked[own] = 0
        near = 100 * common >= percent * (sizes[k] + sizes[first:] - common)
        for other in np.flatnonzero(near) + first:
            if root[other] != root[k]:
                links.append((int(ids[k]), int(ids[other])))
                root[root == root[other]] = root[k]
    return links


def _compare(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("id", "ascending")])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["members"]]
        links = []
        blocks = table["block"].to_numpy()
        if len(sets) > 1:
            links = spanning_links(table["id"].to_numpy(), blocks, sets, percent)
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)],
                        schema=schema)
    return run


def _family_links(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the members of each family, from their full sets."""
    sets = staged(
        docs.join(families.select(F.col("id").alias("member")), F.col("id") == F.col("member"))
        .select("id", "text")
        .mapInArrow(_full_sets(width), "id long, shingles long, members binary"), "sets")
    sized = families.join(sets.select("id", "shingles"), "id").groupBy("component_id").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS),
                   F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).alias("blocks"))
    # Families meet their sizes as ids only; sets are joined by their own id.
    placed = (sets.join(families.join(sized, "component_id"), "id")
              .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("component_id", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "block", "id", "members"))
    return placed.groupBy("component_id", "low", "high").applyInArrow(
        lambda key, table: _compare(percent)(table), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * common >= percent * union`` holds for
    their sets of ``width``-word shingles.  ``component_id`` is the smallest id
    that links lead to, ``kept`` says whether that is the document's own.
    Null and empty texts have no shingles and are linked with nothing.  Rows
    without an id take no part, have no component and are kept.  Rows that
    repeat an id are one document.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = band_rows(percent / 100)
    signed = staged(docs.mapInArrow(
        _signatures(width, rows),
        "id long, shingles long, digest binary, bands array<long>"), "signatures")
    classes = staged(
        signed.where("id is not null and shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("class"), F.first("bands").alias("bands")), "classes")
    keys = classes.select("class", F.explode("bands").alias("key"))
    shared = (keys.groupBy("key").agg(F.min("class").alias("hub"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    families = staged(connected_components(
        keys.join(shared, "key").where("class <> hub")
        .select(F.col("class").alias("a"), F.col("hub").alias("b")).distinct()), "families")
    components = connected_components(_family_links(docs, families, width, percent))
    named = (classes.select("digest", "class")
             .join(components.withColumnRenamed("id", "class"), "class", "left")
             .select("digest", F.coalesce("component_id", "class").alias("component_id")))
    return (signed.join(named, "digest", "left")
            .select(F.col("id").alias("doc_id"), F.col("shingles").alias("n_shingles"),
                    F.when(F.col("shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    own = "gone"
    while own in map(str.lower, docs.columns):
        own += "_"
    gone = (near_duplicates(docs, id_col, text_col, width, percent).where("not kept")
            .select(F.col("doc_id").alias(own)))
    return docs.join(gone, F.col(f"`{id_col}`") == F.col(own), "left_anti")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies in the whole ``documents`` table: texts that share at least
    85 % of their three-word shingles, directly or through others."""
    return near_duplicates(load(spark, source_dir, "documents"), width=3, percent=85)
