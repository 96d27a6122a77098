"""Reproducible random draws as column expressions.

Spark's ``rand(seed)`` depends on how rows are partitioned, so a retried or re-planned job
could draw differently.  These draws depend only on a seed, a purpose tag and key columns
of the row (plus a step number where a row draws repeatedly):

    key = seed | tag | key columns ...
    h   = first 52 bits of md5(key)
    u   = (h + 0.5) / 2^52            -- strictly between 0 and 1
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def _key(seed: int, tag: str, keys) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.concat_ws("|", *parts)


def uniform(seed: int, tag: str, *keys: str | Column) -> Column:
    """A uniform draw in (0, 1) determined by the seed, the tag and the key values."""
    h = F.conv(F.substring(F.md5(_key(seed, tag, keys)), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(TWO_52)


def normal(seed: int, tag: str, *keys: str | Column) -> Column:
    """A standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(seed, f"{tag}:r", *keys)
    u2 = uniform(seed, f"{tag}:a", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def randint(seed: int, tag: str, low: int, high: int, *keys: str | Column) -> Column:
    """An integer drawn uniformly from ``[low, high)``."""
    return (F.lit(low) + F.floor(uniform(seed, tag, *keys) * F.lit(high - low))).cast("int")


def choice(seed: int, tag: str, values: list, *keys: str | Column) -> Column:
    """One of ``values`` chosen uniformly."""
    idx = randint(seed, tag, 0, len(values), *keys)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def bernoulli(seed: int, tag: str, p: float, *keys: str | Column) -> Column:
    """True with probability ``p``."""
    return uniform(seed, tag, *keys) < F.lit(p)
