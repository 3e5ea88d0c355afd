"""Fast similarity sketches: MinHash-like signatures that are always full.

An ordinary one-pass MinHash leaves coordinates of small sets empty.  Here a
set is thrown at its ``size`` coordinates in rounds.  In each of the first
``size`` rounds every element is hashed afresh to one coordinate and a value;
in round ``size + j`` all elements fall into coordinate ``j``.  A coordinate
keeps the smallest value of the earliest round that reached it, and a set is
done as soon as all of its coordinates are filled: about one round for large
sets, and never more than ``2 * size``.  Two sets agree in a coordinate with
the probability of their Jaccard similarity, with concentration as for
independent samples, which is what banding needs.
"""

from __future__ import annotations

import numpy as np

from mlweave.llm.shingles import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(flat: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` values for each set ``flat[bounds[i]:bounds[i+1]]``.

    Rows of empty sets hold the largest 64-bit value throughout.
    """
    count = len(bounds) - 1
    out = np.full(count * size, _EMPTY, dtype=np.uint64)
    lengths = np.diff(bounds)
    open_sets = np.flatnonzero(lengths)
    items = flat
    owner = np.repeat(np.arange(count), lengths)
    for turn in range(2 * size):
        if len(open_sets) == 0:
            break
        value = mix(items, seed=1000 + turn)
        if turn < size:
            place = (value >> np.uint64(32)) % np.uint64(size)
            value = mix(value, seed=1)
        else:
            place = np.full(len(items), turn - size, dtype=np.uint64)
        # The round fills the top 16 bits, so an earlier round always wins.
        value = (value >> np.uint64(16)) | np.uint64(turn << 48)
        at = owner * size + place.astype(np.int64)
        np.minimum.at(out, at, value)
        full = (out.reshape(count, size)[open_sets] != _EMPTY).all(axis=1)
        if full.any():
            open_sets = open_sets[~full]
            still = np.zeros(count, dtype=bool)
            still[open_sets] = True
            stay = still[owner]
            items, owner = items[stay], owner[stay]
    return out.reshape(count, size)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """Hash every run of ``rows`` coordinates: one 64-bit key per band."""
    count, size = signatures.shape
    bands = size // rows
    parts = signatures[:, :bands * rows].reshape(count, bands, rows)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (count, 1))
    for k in range(rows):
        keys = mix(keys + parts[:, :, k], seed=k + 1)
    return keys
