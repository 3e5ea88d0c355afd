"""Word shingles of whole texts as 64-bit hashes, computed in NumPy straight
from the UTF-8 bytes of an Arrow string column.

Words are the maximal runs without white space (space, tab to carriage
return), with the letters A to Z in lower case.  A text's set holds every
distinct run of ``width`` consecutive words; a text with fewer words is one
shingle, and a text without words has an empty set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, by doubling."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, 1 << 64))
        upto = min(n, 2 * done)
        out[done:upto] = out[:upto - done] * step
        done = upto
    return out


_POW = _powers(_BASE, _CHUNK + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x + np.uint64((seed * 0xD1B54A32D192ED03 + _BASE) & _WORD)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of stretches of ``data``, with A to Z in lower case.

    Sums of bytes times powers of an odd base give every stretch's polynomial
    by one subtraction, and the inverse power moves it to position 0.
    """
    if len(data) <= _CHUNK:
        pow_, inv = _POW, _INV
    else:  # one word longer than a chunk
        pow_ = _powers(_BASE, len(data) + 1)
        inv = _powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * pow_[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inv[starts])


def _word_hashes(data: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray,
                                                               np.ndarray]:
    """The hash of every word of ``data`` and where it starts.

    ``heads`` are the positions at which a new text begins, so that the last
    word of one text and the first of the next stay apart.
    """
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[heads] = solid[heads]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = heads[heads > 0]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends), starts


def _pieces(data: np.ndarray):
    """Cut a text into stretches of about a chunk, at white space."""
    at = 0
    while at < len(data):
        end = min(len(data), at + _CHUNK)
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
        yield data[at:end]
        at = end


def _runs(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[
        np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, end to end,
    and the offsets that part the texts."""
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < width))
    runs = np.full(max(0, len(words) - width + 1), width, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + words[k:k + len(runs)], seed=k + 1)
    sizes = np.maximum(count - width + 1, 0)
    keep = np.zeros(len(words) + 1, dtype=np.int64)
    full = sizes > 0
    np.add.at(keep, bounds[:-1][full], 1)
    np.add.at(keep, bounds[:-1][full] + sizes[full], -1)
    runs = runs[np.cumsum(keep)[:len(runs)] > 0]
    if len(short):  # texts of fewer words: the whole text is one run
        own = np.empty(len(short), dtype=np.uint64)
        for i, k in enumerate(short):
            value = np.full(1, count[k], dtype=np.uint64)
            for j, word in enumerate(words[bounds[k]:bounds[k + 1]]):
                value = mix(value + word, seed=j + 1)
            own[i] = value[0]
        at = np.r_[0, np.cumsum(sizes)][short]
        runs = np.insert(runs, at, own)
        sizes[short] = 1
    return runs, np.r_[0, np.cumsum(sizes)]


def _distinct(runs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray,
                                                             np.ndarray]:
    """Sort every text's hashes and drop the repeats."""
    for k in range(len(bounds) - 1):
        runs[bounds[k]:bounds[k + 1]].sort()
    new = np.ones(len(runs), dtype=bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    total = np.r_[0, np.cumsum(new)]
    return runs[new], total[bounds]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and the
    offsets that part them.  Null texts count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body else np.empty(0, np.uint8)
    sets: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        # As many whole texts as fit a chunk, or one that is longer.
        upto = int(np.searchsorted(offsets, offsets[at] + _CHUNK, "right")) - 1
        upto = min(max(upto, at + 1), len(texts))
        block = data[offsets[at]:offsets[upto]]
        if upto == at + 1 and len(block) > _CHUNK:
            words = np.concatenate(
                [_word_hashes(piece, np.zeros(1, np.int64))[0]
                 for piece in _pieces(block)])
            bounds = np.array([0, len(words)])
        elif len(block):
            edges = offsets[at:upto + 1] - offsets[at]
            heads = np.unique(edges[:-1][np.diff(edges) > 0])
            words, starts = _word_hashes(block, heads)
            bounds = np.searchsorted(starts, edges)
        else:
            words, bounds = np.empty(0, np.uint64), np.zeros(upto - at + 1, int)
        flat, bounds = _distinct(*_runs(words, bounds, width))
        sets.append(flat)
        sizes.append(np.diff(bounds))
        at = upto
    if not sets:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(sets), np.r_[0, np.cumsum(np.concatenate(sizes))]
