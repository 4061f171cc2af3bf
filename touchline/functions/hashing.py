"""Seeded, partition-independent pseudo-random numbers.

Every draw is a hash of (seed, salt, key), so a value depends only on the
row's key and never on partitioning or row order:

    h(salt, key) = first 8 hex digits of md5('seed:salt:key'), as an integer
    u(salt, key) = (h + 0.5) / 2^32, uniform in (0, 1)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import TWO_PI, col_of

TWO_32 = 4294967296.0


def seeded_hash(salt: str, key: Column | str, seed: int = 7) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(salt: str, key: Column | str, seed: int = 7) -> Column:
    return (seeded_hash(salt, key, seed).cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def seeded_normal(key: Column | str, seed: int = 7, sd: float = 1.0) -> Column:
    """Box-Muller normal draw from the uniforms of salts 'noise1' and 'noise2'."""
    u1 = seeded_uniform("noise1", key, seed)
    u2 = seeded_uniform("noise2", key, seed)
    return F.lit(float(sd)) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(TWO_PI) * u2)
