"""Seeded pseudo-random keys computed from row identity.

Sampling and splitting never use ``rand()``: a key hashed from
``(purpose, seed, review_id)`` is the same on every run, on any cluster
layout, and when a lost partition is recomputed. Different purposes give
independent keys, so rows kept by one sampler are not favoured by the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def random_key(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A 64-bit signed hash of the purpose, the seed and the given columns."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(purpose), F.lit(int(seed)).cast("bigint"), *parts)


def uniform(seed: int, purpose: str, *cols: Column | str) -> Column:
    """A repeatable uniform double in [0, 1) per row: the top 53 bits of :func:`random_key`."""
    return F.shiftrightunsigned(random_key(seed, purpose, *cols), 11).cast("double") / F.lit(_TWO_POW_53)
