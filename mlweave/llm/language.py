"""Language identification by the nearest centroid of character n-grams.

A text becomes counts of its one- to three-byte sequences, hashed to ``SIZE``
places; letters count in lower case and everything between words as one space.
Counts are damped, weighted by inverse document frequency and scaled to length
one.  Each language has several centroids, found by clustering its training
texts by cosine, so that plain prose, tables and shouting do not blur into one
average.  The closest centroid names the language; a text that is further from
it than nearly all training texts were is flagged as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.tables import load

SIZE = 4096
SAMPLE = 2000
"""Training texts in all, about as many of each language."""
CENTROIDS = 4
UNDETERMINED = "und"
_SLICE = 1 << 20

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(65), *range(91, 97), *range(123, 128)]] = 32


def _counts(text: np.ndarray) -> np.ndarray:
    """Hashed n-gram counts of a text's bytes."""
    out = np.zeros(SIZE)
    for at in range(0, len(text), _SLICE):
        # Slices overlap so that no sequence is lost between them.
        codes = _FOLD[text[max(0, at - 2):at + _SLICE]]
        gap = codes == 32
        codes = codes[~(gap & np.r_[True, gap[:-1]])]
        grams = codes
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint32(256) + codes[size - 1:]
            places = (grams * np.uint32(2654435761) + np.uint32(size * 97)) >> np.uint32(20)
            out += np.bincount(places, minlength=SIZE)
    return out


def has_letter(text: str) -> bool:
    """Whether a text holds any letter, of any script."""
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Centroids (rows) with their languages and largest usual distances."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vectors of length one (or zero)."""
        x = np.log1p(counts) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def classify(self, counts: np.ndarray) -> list[tuple[str, float, bool]]:
        """Language, cosine from 0 to 1, and whether the text is too far."""
        near = self.vectors(counts) @ self.centroids.T
        best = near.argmax(axis=1)
        score = np.clip(near[np.arange(len(best)), best], 0, 1)
        return [(self.languages[k], float(s), bool(1 - s > self.reach[k]))
                for k, s in zip(best, score, strict=True)]


def _clustered(x: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from spread-out starts: centroids and assignment."""
    centres = x[:1]
    while len(centres) < min(clusters, len(x)):
        far = (x @ centres.T).max(axis=1).argmin()
        centres = np.vstack([centres, x[far]])
    for _ in range(12):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.stack([x[own == k].sum(axis=0) if (own == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres, (x @ centres.T).argmax(axis=1)


def fit_languages(counts: np.ndarray, languages: list[str],
                  clusters: int = CENTROIDS) -> LanguageModel:
    """Fit centroids on n-gram counts (rows) with known languages."""
    shown = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + shown)) + 1
    model = LanguageModel(weights, np.empty((0, SIZE)), [], np.empty(0))
    x = model.vectors(counts)
    names = np.array(languages)
    centroids, reach = [], []
    for name in sorted(set(languages)):
        own = x[names == name]
        centres, near = _clustered(own, clusters)
        away = 1 - (own * centres[near]).sum(axis=1)
        for k in range(len(centres)):
            centroids.append(centres[k])
            model.languages.append(name)
            reach.append(1.2 * np.quantile(away[near == k], 0.99) + 0.05
                         if (near == k).any() else 0.05)
    model.centroids, model.reach = np.array(centroids), np.array(reach)
    return model


def _rows(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in pc.fill_null(texts.cast(pa.large_binary()), b""):
        yield _counts(np.frombuffer(text.as_buffer(), np.uint8))


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on at most ``sample`` rows with a text, an id and a language; None
    without any.

    Rows are drawn by a hash of their id, which is stretched by the frequency
    of their language, so that rare languages get as many as frequent ones.
    """
    usable = (docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                          F.col(f"`{lang_col}`").alias("lang"))
              .where("id is not null and lang is not null and text is not null"))
    shares = usable.groupBy("lang").agg(F.count("*").alias("n"))
    chance = (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) + 1).cast("double") * F.col("n")
    chosen = (usable.select("id", "lang").join(shares, "lang").orderBy(chance, "id", "lang")
              .limit(sample).select(F.col("id").alias("chosen"), F.col("lang").alias("named")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [c.astype("<f4").tobytes() for c in _rows(batch["text"])]
            yield pa.record_batch([batch["id"].cast(pa.int64()), batch["lang"],
                                   pa.array(counts, pa.binary())], names=["id", "lang", "counts"])
    # ``sample`` rows of SIZE numbers reach the driver.
    rows = (usable.join(F.broadcast(chosen), F.expr("id = chosen and lang = named"))
            .select("id", "lang", "text")
            .mapInArrow(run, "id long, lang string, counts binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.id, r.lang))
    return fit_languages(np.stack([np.frombuffer(r.counts, "<f4") for r in rows]),
                         [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score, rejected``.

    ``score`` is the cosine to the nearest centroid.  Texts that are null or
    have no letter are ``und`` with score 0; so is everything without a model.
    Other columns of ``docs`` are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                named = [(UNDETERMINED, 0.0, True)] * some.num_rows
                if model:
                    named = [found if text is not None and has_letter(text) else none
                             for found, none, text in zip(
                                 model.classify(np.stack(list(_rows(some["text"])))), named,
                                 some["text"].to_pylist(), strict=True)]
                yield pa.record_batch([some["id"], *map(pa.array, zip(*named, strict=True))],
                                      names=["doc_id", "lang_pred", "score", "rejected"])
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table.  A quarter of the
    documents, by a check sum of their id, is held out of training, so that
    the predictions for it show how reliable the others are."""
    docs = load(spark, source_dir, "documents")

    def held_out(column: str):
        return F.coalesce(F.crc32(F.col(column).cast("string")) % 4 == 2, F.lit(False))
    model = train_languages(docs.where(~held_out("doc_id")))
    return identify(docs, model).select("doc_id", held_out("doc_id").alias("held_out"),
                                        "lang_pred", "score", "rejected")
