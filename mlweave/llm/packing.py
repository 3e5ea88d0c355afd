"""Packing tokenized documents into training sequences of a fixed length.

Every document is tokenized once and cut only where it is longer than a
sequence.  The pieces are written with their place among pieces of the same
length, the histogram of lengths (at most one row per token of capacity) is
turned into a packing plan, and each piece finds its sequence by its length and
place.  Neither texts nor pieces are collected or sorted.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from mlweave.llm.length_packing import Plan, plan_packing
from mlweave.llm.staging import staged
from mlweave.tables import load

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED = 200_000
#: Latin letters, which normalisation only makes small, and closing ASCII signs but
#: for the apostrophe, which may start a piece of its own.
_PLAIN_WORD = re.compile(r"([a-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token ids of texts from a tokenizer that drops white space and letter
    case, which therefore encodes each word by itself.  Words seen before are
    not encoded again: the last ``REMEMBERED`` new ones and those before them.
    Plain words go straight to the tokenizer's merges, which see letters and
    punctuation apart, so that both are remembered by themselves; all others take
    the tokenizer's full way.  Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges = self.tokenizer.model
        self.written = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                        for c in map(chr, range(0xDF, 0x100)) if c != "÷"}
        self.packed = [struct.pack("<I", k) for k in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _merged(self, part: str, fresh: dict[bytes, bytes]) -> bytes:
        """Ids of letters or of punctuation, which are added to ``fresh`` if new."""
        key = part.encode()
        ids = self.known.get(key) or fresh.get(key) or self.older.get(key)
        if ids is None:
            written = part if part.isascii() else part.lower().translate(self.written)
            ids = b"".join([self.packed[t.id] for t in self.merges.tokenize(written)])
        fresh[key] = ids
        return ids

    def _encode_new(self, words: list[bytes], fresh: dict[bytes, bytes]) -> None:
        """Add the words' ids to ``fresh``."""
        others = []
        for word in words:
            plain = _PLAIN_WORD.fullmatch(word.decode())
            if plain is None:
                others.append(word)
                continue
            letters, signs = plain.groups()
            ids = self._merged(letters, fresh)
            if signs:
                fresh[word] = ids + self._merged(signs, fresh)
            else:
                fresh[word] = ids
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in others],
                                                   add_special_tokens=False)
        for word, some in zip(others, encoded, strict=True):
            fresh[word] = b"".join([self.packed[k] for k in some.ids])

    def encode_all(self, texts: list[bytes]) -> Iterator[bytes]:
        """Ids of each text, which is given in UTF-8."""
        words = [t.lower().replace(b"\n", b" ").split(b" ") for t in texts]
        found = [list(map(self.known.get, some)) for some in words]
        gaps = [[k for k, ids in enumerate(some) if ids is None] for some in found]
        unknown = {some[k] for some, open_ in zip(words, gaps, strict=True) for k in open_}
        fresh = {word: self.older[word] for word in unknown if word in self.older}
        self._encode_new(list(unknown - fresh.keys()), fresh)
        for some, ids, open_ in zip(words, found, gaps, strict=True):
            for k in open_:
                ids[k] = fresh[some[k]]
            yield b"".join(ids)
        if len(self.known) + len(fresh) > REMEMBERED:
            self.older, self.known = self.known, {}
        self.known.update(fresh)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(name: str, definition: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = WordEncoder(definition)
    return _ENCODERS[name]


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                     end_id: int = END_ID, keep_ids: bool = False, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    Returns ``doc_id, piece, start, length, ids_crc32``, with ``keep_ids`` also
    ``token_ids``, and ``part`` and ``place``: how many pieces of the same
    length come before in the same part of the table.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    name = hashlib.sha256(definition.encode()).hexdigest()
    end = np.array([end_id], dtype="<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
    if keep_ids:
        columns, types = [*columns, "token_ids"], [*types, pa.list_(pa.int32())]
        kinds += ", token_ids array<int>"
    schema = pa.schema(list(zip(columns, types, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, definition)
        part = TaskContext.get().partitionId()
        places: dict[int, int] = defaultdict(int)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                texts = [text or b"" for text in some["text"].cast(pa.binary()).to_pylist()]
                rows = []
                for doc_id, ids in zip(some["id"].to_pylist(), encoder.encode_all(texts),
                                       strict=True):
                    ids += end
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, k, start // 4, length, zlib.crc32(own), part,
                                     places[length], *([np.frombuffer(own, "<i4")] * keep_ids)))
                        places[length] += 1
                yield pa.record_batch([pa.array(c, t) for c, t in
                                       zip(zip(*rows, strict=True), types, strict=True)],
                                      schema=schema)
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, kinds))


def _slots(plan: Plan) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, in the order of their rank: runs of
    pieces that fill the same configuration."""
    used: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for parts, copies in zip(plan.configurations, plan.copies, strict=True):
        offset = 0
        for length in sorted(set(parts), reverse=True):
            each = parts.count(length)
            rows.append((length, used[length], each, first, offset))
            used[length] += each * copies
            offset += each * length
        first += copies
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "each", "first", "offset"), table.T, strict=True))


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces with
    ``length, part, place``; drops the latter two."""
    counts = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    # One row per length, so at most ``capacity`` of them.
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    slots = _slots(plan_packing({r["length"]: r["n"] for r in histogram}, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = (pieces.join(counts.select("length", "part", before.alias("before")),
                          ["length", "part"])
              .withColumn("place", F.col("place") + F.col("before"))
              .select(*[c for c in pieces.columns if c != "part"]))
    span = np.int64(1) << np.int64(44)

    # Only lengths and places go to Python; token ids stay in their rows.
    @F.pandas_udf("sequence_id long, offset long")
    def slot(lengths: pd.Series, places: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), places.to_numpy()
        runs = slots["length"] * span + slots["rank"]
        k = np.searchsorted(runs, length * span + rank, "right") - 1
        turn, each = rank - slots["rank"][k], slots["each"][k]
        return pd.DataFrame({"sequence_id": slots["first"][k] + turn // each,
                             "offset": slots["offset"][k] + turn % each * length})
    return (ranked.withColumn("slot", slot("length", "place"))
            .select(*[c for c in ranked.columns if c != "place"], "slot.sequence_id",
                    "slot.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, keep_ids: bool = False, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize and pack all documents; one row per piece.

    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, with
    ``keep_ids`` also ``token_ids``.  A null or empty text is just the end
    token; rows with a null or repeated id are packed like others; other
    columns of ``docs`` are ignored.
    """
    pieces = staged(tokenized_pieces(docs, tokenizer_path, capacity, end_id, keep_ids,
                                     id_col, text_col), "pieces")
    first = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return assign_sequences(pieces, capacity).select(*first, *(["token_ids"] * keep_ids))


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """The tokenizer's definition in its folder, by default ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, source_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """The whole ``documents`` table in sequences of 4096 tokens, with next to
    no padding."""
    return pack_documents(load(spark, source_dir, "documents"), tokenizer_file(tokenizer_dir))
