"""Byte-level BPE encoding and decoding of whole texts by a table of ranks.

Encoding looks a pre-token up in two tiers.  A minimal perfect hash over the
vocabulary answers pre-tokens that are tokens themselves with one array access
and one comparison.  The others start as linked single bytes, and a heap of
neighbouring pairs hands out the merge of the lowest rank, leftmost first,
until no pair is in the vocabulary.  What a worker has encoded it remembers, up
to ``REMEMBERED`` pre-tokens.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import struct
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from mlweave.tables import load

#: How texts are split before encoding, as the rank files expect it.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 500_000
_AT_ONCE = 1 << 16


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in order of their rank, which is their id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """Maps each of n known byte strings to a slot of its own in 0 .. n - 1.

    Keys are dealt to small buckets.  The largest buckets first search for a
    seed that puts all of their keys in free slots; buckets of one key get a
    free slot outright, stored as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        count = len(keys)
        self.buckets = count // 2 + 1
        self.seeds = [0] * self.buckets
        self.slots = [-1] * count
        groups: list[list[int]] = [[] for _ in range(self.buckets)]
        for k, key in enumerate(keys):
            groups[xxhash.xxh3_64_intdigest(key) % self.buckets].append(k)
        order = sorted(range(self.buckets), key=lambda b: -len(groups[b]))
        free = (p for p in range(count) if self.slots[p] < 0)
        for b in order:
            group = groups[b]
            if len(group) > 1:
                seed, places = 0, []
                while len(set(places)) < len(group) or any(self.slots[p] >= 0 for p in places):
                    seed += 1
                    places = [xxhash.xxh3_64_intdigest(keys[k], seed) % count for k in group]
                self.seeds[b] = seed
                for k, p in zip(group, places, strict=True):
                    self.slots[p] = k
            elif group:
                place = next(free)
                self.seeds[b] = -place - 1
                self.slots[place] = group[0]

    def key_index(self, key: bytes) -> int:
        """The index of a known key; any index for an unknown one."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.buckets]
        if seed < 0:
            return self.slots[-seed - 1]
        return self.slots[xxhash.xxh3_64_intdigest(key, seed) % len(self.slots)]


class Irregular(Exception):
    """A word that cannot be encoded apart from the white space around it."""


class Codec:
    """Encoder and decoder for one vocabulary.

    Ids are passed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokens: list[bytes], table: PerfectHash | None = None):
        self.tokens = tokens
        self.table = table or PerfectHash(tokens)
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(PATTERN)
        self.pieces = _Memory(self.encode_piece)
        self.words = _Memory(self._encode_word)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token that is not in the vocabulary."""
        size = len(piece)
        rank_of = self.ranks.get
        after = list(range(1, size + 1))       # where the next part begins
        before = list(range(-1, size - 1))     # where the one before begins
        heap = [(rank, k, k + 2) for k in range(size - 1)
                if (rank := rank_of(piece[k:k + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, k, end = heapq.heappop(heap)
            # Out of date unless both halves are still the parts they were.
            middle = after[k]
            if middle < 0 or middle >= size or after[middle] != end:
                continue
            after[k], after[middle] = end, -1
            if end < size:
                before[end] = k
                if (rank := rank_of(piece[k:after[end]])) is not None:
                    heapq.heappush(heap, (rank, k, after[end]))
            if (left := before[k]) >= 0 and (rank := rank_of(piece[left:end])) is not None:
                heapq.heappush(heap, (rank, left, end))
        ids, k = [], 0
        while k < size:
            ids.append(self.ranks[piece[k:after[k]]])
            k = after[k]
        return ids

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one pre-token: the vocabulary first, then merges."""
        raw = piece.encode()
        whole = self.table.key_index(raw)
        ids = [whole] if self.tokens[whole] == raw else self.merge(raw)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word with the space before it."""
        if not word or word[0].isspace():
            raise Irregular
        return b"".join(map(self.pieces.__getitem__, self.split.findall(" " + word)))

    def encode(self, text: str) -> bytes:
        """All ids of a text.

        A pre-token never reaches over a single space into the next word, so
        texts are taken word by word.  Where a space is followed by more white
        space that does not hold, and the whole text is split by the pattern.
        """
        head, *words = text.split(" ")
        try:
            if words and (not head or head[-1].isspace()):
                raise Irregular
            return (b"".join(map(self.pieces.__getitem__, self.split.findall(head)))
                    + b"".join(map(self.words.__getitem__, words)))
        except Irregular:
            found = (m[0] for m in self.split.finditer(text))
            return b"".join(b"".join(map(self.pieces.__getitem__, some))
                            for some in batched(found, _AT_ONCE))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Memory(dict):
    """Results of a function by argument, for short arguments."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        out = self.compute(key)
        if len(key) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = out
        return out


_CODECS: dict[str, Codec] = {}


def _codec(name: str, tokens: list[bytes], table: PerfectHash) -> Codec:
    """The worker's codec for a vocabulary, kept from task to task."""
    if name not in _CODECS:
        _CODECS.clear()
        _CODECS[name] = Codec(tokens, table)
    return _CODECS[name]


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text: ``doc_id, ids`` (binary, little-endian unsigned
    32-bit integers).  Null texts count as empty and give no ids; other columns
    of ``docs`` are ignored."""
    return _mapped(docs, ranks_path, id_col, text_col, "doc_id long, ids binary",
                   lambda codec, text: (codec.encode(text),))


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every text and decode the ids again: ``doc_id, n_tokens,
    ids_sha256, decoded_sha256``.  Nulls are treated as by ``encode_texts``."""
    def digests(codec: Codec, text: str) -> tuple[int, str, str]:
        ids = codec.encode(text)
        return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(codec.decode(ids)).hexdigest())
    return _mapped(docs, ranks_path, id_col, text_col,
                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   digests)


def _mapped(docs: DataFrame, ranks_path: str, id_col: str, text_col: str, schema: str,
            row) -> DataFrame:
    tokens = read_ranks(ranks_path)
    table = PerfectHash(tokens)
    name = hashlib.sha256(b"\0".join(tokens)).hexdigest()
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.strip().split() for f in schema.split(",")]
    arrow = pa.schema([(n, types[t]) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, tokens, table)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [row(codec, text.as_py() or "") for text in part["text"]]
                yield pa.record_batch(
                    [part["id"], *(pa.array(c, t) for c, t in
                                   zip(zip(*rows, strict=True), arrow.types[1:], strict=True))],
                    schema=arrow)
    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(run, schema))


def byte_bpe_tokens(spark: SparkSession, source_dir: str,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table, to compare
    encodings between systems and to prove that decoding restores each text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(load(spark, source_dir, "documents"), os.path.join(folder, RANKS_FILE))
