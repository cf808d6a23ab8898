"""Deterministic pseudo-random column expressions.

Each value is a hash of a seed and the row's keys. Unlike `rand()`, it is stable across task retries
and repartitioning, and can be reproduced in any tool that supports MD5.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    get,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from gridtally.functions.values import ColumnOrName, as_column

HASH_RANGE = 2**32


def seeded_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Return the first 8 hex digits of MD5(`seed|key|key...`) as an integer below `HASH_RANGE`."""
    hash_input = concat_ws(
        "|", lit(str(seed)), *[as_column(key).cast("string") for key in keys]
    )
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("long")


def uniform(
    seed: int, *keys: ColumnOrName, low: float = 0.0, high: float = 1.0
) -> Column:
    """Return a uniformly distributed double in [low, high)."""
    return seeded_hash(seed, *keys) / HASH_RANGE * (high - low) + low


def uniform_int(seed: int, *keys: ColumnOrName, low: int = 0, high: int) -> Column:
    """Return a uniformly distributed integer in [low, high)."""
    return uniform(seed, *keys, high=high - low).cast("int") + low


def uniform_choice(choices: Sequence, seed: int, *keys: ColumnOrName) -> Column:
    """Select one of `choices` with equal probability."""
    return get(lit(list(choices)), uniform_int(seed, *keys, high=len(choices)))


def hash_fraction(seed: int, *keys: ColumnOrName) -> Column:
    """Return a double in [0, 1). Much cheaper than `uniform`, but reproducible only in Spark."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / 2.0**53
