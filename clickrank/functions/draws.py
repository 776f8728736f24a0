"""Deterministic pseudo-random sampling based on hashed keys.

Unlike ``rand()``, these functions give a row the same value across partitionings and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    exp,
    get,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

Key = Column | str | int


def hash_keys(*keys: Key) -> Column:
    """Compute a 64-bit hash of the keys. Python strings and numbers are treated as literals."""
    return xxhash64(*(lit(key) for key in keys))


def uniform(*keys: Key, bits: int = 52) -> Column:
    """Sample uniformly from ``2 ** bits`` evenly spaced values in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_keys(*keys), 64 - bits) + 0.5) / float(2**bits)


def normal(*keys: Key) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(*keys, 0)))
    return radius * cos(math.tau * uniform(*keys, 1))


def log_uniform(low: float, high: float, *keys: Key) -> Column:
    """Sample from the log-uniform distribution between ``low`` and ``high``."""
    return low * exp(math.log(high / low) * uniform(*keys))


def choice(options: Sequence[int], *keys: Key) -> Column:
    """Sample one of ``options`` with equal probability."""
    return get(
        lit(list(options)), pmod(hash_keys(*keys), lit(len(options))).cast("int")
    )
