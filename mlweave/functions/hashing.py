"""Layout-independent pseudo-random draws.

A row's draw is a function of its key and a seed only, so a split gives the
same parts on any partitioning, row order or engine.  The draw is the first
32 bits of ``md5('<seed>:<key>')`` divided by 2^32; the same expression is
easy to write in other SQL engines.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_draw(seed: int, *keys: Column | str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the key values.

    Several keys are joined with ':' before hashing.
    """
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    high = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return high.cast("double") / F.lit(4294967296.0)


def in_test(seed: int | None, fraction: float, *keys: Column | str) -> Column:
    """True for rows of the test part, which has share ``fraction``.

    ``seed=None`` draws a fresh seed for this call.
    """
    if seed is None:
        seed = random.randrange(1 << 31)
    return unit_draw(seed, *keys) < F.lit(float(fraction))
