"""Toxicity by a chain of linear models over hashed words.

The labels say whether a text is toxic.  The categories are toxicity in each
language of the labelled texts, the most frequent first, and toxicity as such
last.  Every model sees the words of a text and how likely the models before it
found their categories.  So that these likelihoods are as uncertain in training
as they will be later, they come from models that did not see the text: each
category is first fitted on all folds but one, for each fold in turn.

Words are runs of letters; each counts by itself and by its beginnings, since
insults are inflected.  Counts enter by their logarithm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.llm.shingles import span_hashes
from mlweave.tables import load

SAMPLE = 6000
"""Labelled documents that train the chain, chosen by a hash of their id."""
FEATURES = 600
FOLDS = 4
PREFIXES = (5, 7)
_SLICE = 1 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _hash_counts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text and how often each occurs."""
    found = []
    at = 0
    while at < len(data):
        end = min(len(data), at + _SLICE)
        while end < len(data) and _LETTER[data[end]]:
            end += 1
        part = data[at:end]
        edges = np.flatnonzero(np.diff(_LETTER[part], prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        found.append(span_hashes(part, starts, ends))
        for size in PREFIXES:
            long = ends - starts > size
            found.append(span_hashes(part, starts[long], starts[long] + size) + np.uint64(size))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(np.concatenate(found), return_counts=True)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and counts of each text; null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for text in texts:
        yield _hash_counts(np.frombuffer(text.as_buffer(), np.uint8))


def _fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 150, keep: float = 5e-4,
                  rate: float = 0.1) -> np.ndarray:
    """Weights and, last, the intercept of a ridge logistic regression."""
    w = np.zeros(x.shape[1] + 1)
    w[-1] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = _chance(x, w) - y
        slope = np.r_[x.T @ error / len(y) + keep * w[:-1], error.mean()]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w


def _chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p)) / 4


@dataclass
class ToxicityChain:
    """``models[k]`` weighs the features and the ``k`` categories before."""

    categories: list[str]
    features: np.ndarray
    models: list[np.ndarray]
    threshold: float

    def _row(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        row = np.zeros(len(self.features), np.float32)
        at = np.searchsorted(self.features, found)
        at[at == len(self.features)] = 0
        known = self.features[at] == found if len(self.features) else np.zeros(len(found), bool)
        row[at[known]] = np.log1p(counts[known])
        return row

    def matrix(self, texts: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """A row of feature values for each text."""
        rows = [self._row(*t) for t in texts]
        return np.stack(rows) if rows else np.zeros((0, len(self.features)), np.float32)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        out = np.empty((len(x), len(self.models)))
        for k, w in enumerate(self.models):
            out[:, k] = _chance(np.hstack([x, _logit(out[:, :k])]), w)
        return out


def _telling(texts: list[tuple[np.ndarray, np.ndarray]], marks: np.ndarray) -> np.ndarray:
    """The features that tell the texts of some category (columns of
    ``marks``) from the rest best, by the z-score of their share."""
    flat = np.concatenate([t[0] for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t[0]) for t in texts])
    keys, where = np.unique(flat, return_inverse=True)
    held = np.bincount(where, minlength=len(keys))
    score = np.zeros(len(keys))
    for mark in marks.T:
        size = mark.sum()
        with_it = np.bincount(where, weights=mark[owner], minlength=len(keys))
        share = (held + 1) / (len(texts) + 2)
        z = (with_it - size * share) / np.sqrt(size * share * (1 - share) + 1e-9)
        score = np.maximum(score, np.where(with_it >= 2, np.abs(z), 0))
    best = np.argsort(-score, kind="stable")[:FEATURES]
    return np.sort(keys[best[score[best] > 3]])


def fit_chain(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray,
              languages: list[str | None]) -> ToxicityChain:
    """Fit the chain; without both toxic and clean texts it rejects nothing."""
    toxic = toxic.astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityChain(["toxic"], np.empty(0, np.uint64), [np.array([-30.0])], 1.0)
    names = np.array([x or "" for x in languages])
    seen = {n: toxic[names == n].sum() for n in set(names) - {""}}
    order = sorted((n for n in seen if seen[n] >= FOLDS), key=lambda n: (-seen[n], n))
    marks = np.stack([*(toxic * (names == n) for n in order), toxic], axis=1)
    chain = ToxicityChain([*(f"toxic_{n}" for n in order), "toxic"], _telling(texts, marks), [], 0.5)
    x = chain.matrix(iter(texts)).astype(float)
    fold = np.arange(len(x)) % FOLDS
    for mark in marks.T:
        unseen = np.empty(len(x))
        for k in range(FOLDS):
            unseen[fold == k] = _chance(x[fold == k], _fit_logistic(x[fold != k], mark[fold != k]))
        chain.models.append(_fit_logistic(x, mark))
        x = np.hstack([x, _logit(unseen)[:, None]])
    tried = np.linspace(0.1, 0.9, 81)
    hits = [2 * (toxic * (unseen >= t)).sum() / (toxic.sum() + (unseen >= t).sum()) for t in tried]
    best = np.flatnonzero(np.array(hits) >= max(hits) - 1e-9)
    chain.threshold = float(tried[best].mean())
    return chain


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", lang_col: str = "lang", label_col: str = "toxic",
                   sample: int = SAMPLE) -> ToxicityChain:
    """Fit the chain on at most ``sample`` labelled documents.

    ``labels`` has the id and a 0/1 label; rows with a null in either are left
    out, and so are labels without a document.
    """
    chosen = (labels.select(F.col(f"`{id_col}`").alias("label_id"),
                            F.col(f"`{label_col}`").cast("int").alias("label"))
              .where("label_id is not null and label is not null").distinct()
              .orderBy(F.xxhash64("label_id"), "label_id", "label").limit(sample))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                        F.col(f"`{lang_col}`").alias("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f.tobytes(), n.astype("<i4").tobytes()) for f, n in text_features(batch["text"])]
            yield pa.record_batch([batch["id"].cast(pa.int64()), batch["label"], batch["lang"],
                                   *(pa.array([r[k] for r in found], pa.binary()) for k in (0, 1))],
                                  names=["id", "label", "lang", "found", "counts"])
    # ``sample`` rows of distinct words reach the driver.
    rows = (texts.join(F.broadcast(chosen), F.col("id") == F.col("label_id"))
            .select("id", "label", "lang", "text")
            .mapInArrow(run, "id long, label int, lang string, found binary, counts binary")
            .collect())
    rows.sort(key=lambda r: (r.id, r.label))
    return fit_chain([(np.frombuffer(r.found, np.uint64), np.frombuffer(r.counts, "<i4"))
                      for r in rows], np.array([r.label > 0 for r in rows]), [r.lang for r in rows])


def toxicity(docs: DataFrame, chain: ToxicityChain, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """Probability of every category for every text: ``doc_id``, a column for
    each category, the last of which is ``toxic_probability``, and ``toxic``.
    Null and empty texts have no words and are judged by the intercepts; other
    columns of ``docs`` are ignored."""
    names = ["doc_id", *(f"{c}_probability" for c in chain.categories), "toxic"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = chain.predict(chain.matrix(text_features(batch["text"])))
            yield pa.record_batch([batch["id"], *(pa.array(c) for c in chances.T),
                                   pa.array(chances[:, -1] >= chain.threshold)], names=names)
    kinds = ", ".join(f"`{n}` double" for n in names[1:-1])
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, f"doc_id long, {kinds}, toxic boolean"))


def drop_toxic(docs: DataFrame, chain: ToxicityChain, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that the chain does not find toxic."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = chain.predict(chain.matrix(text_features(batch[text_col])))
            yield batch.filter(pa.array(chances[:, -1] < chain.threshold))
    return docs.mapInArrow(run, docs.schema)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic every text of ``documents`` is, judged by what ``labels``
    says about some of them, to leave toxic texts out of training."""
    docs = load(spark, source_dir, "documents")
    return toxicity(docs, train_toxicity(docs, load(spark, source_dir, "labels")))
