"""From a table of documents to packed training sequences.

``STAGES`` run in order.  Each takes the session, the documents that the stage
before left and the folder of the source tables, and returns a table; ``run``
writes every result to the shared work folder and goes on from the written
copy, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from mlweave.llm.exact_dedup import drop_duplicates
from mlweave.llm.near_dedup import drop_near_duplicates
from mlweave.llm.packing import pack_documents, tokenizer_file
from mlweave.llm.personal_data import redact, train_tagger
from mlweave.llm.staging import staged
from mlweave.llm.toxicity import drop_toxic, train_toxicity
from mlweave.tables import load


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the texts that the toxicity chain rejects."""
    return drop_toxic(docs, train_toxicity(docs, load(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that share 80 % of their five-word
    shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring ``n_chars`` up to date."""
    length = F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars")
    return redact(docs, train_tagger(docs)).withColumn("n_chars", length)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4096 tokens."""
    return pack_documents(docs, tokenizer_file(), keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
