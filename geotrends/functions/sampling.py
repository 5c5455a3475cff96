"""Repeatable key-hash sampling.

A row is sampled when the first 8 hex digits of MD5('<seed>:<key>'), read as an
unsigned 32-bit number, fall below ``fraction * 2^32``. Every copy of a key is sampled
together, the choice needs no shuffle, and a retry with the same seed picks the same rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = float(2**32)


def _seed_prefix(seed: int | Column) -> Column:
    if isinstance(seed, Column):
        return F.concat(seed.cast("string"), F.lit(":"))
    return F.lit(f"{int(seed)}:")


def key_hash_value(key: Column, seed: int | Column) -> Column:
    """The unsigned 32-bit hash of ``'<seed>:<key>'`` as a bigint."""
    digest = F.md5(F.concat(_seed_prefix(seed), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def key_hash_sampled(key: Column, seed: int | Column, fraction: float) -> Column:
    """True when ``key`` falls in the key-hash sample for ``seed`` at ``fraction``.

    An integer h is below the threshold t exactly when h < ceil(t); and for two
    numbers below 2^32 written as 8 lowercase hex digits, text order is number order.
    So the digest prefix is compared as text with the hex form of ceil(t), which
    saves converting every digest to a number.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    bound = math.ceil(fraction * HASH_SPACE)
    if bound >= 2**32:
        return key.isNotNull() | key.isNull()
    prefix = F.substring(F.md5(F.concat(_seed_prefix(seed), key)), 1, 8)
    return prefix < F.lit(f"{bound:08x}")
