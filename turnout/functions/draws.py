"""Deterministic, hash-based random number generation.

Each value is a hash of the seed, a salt and the row's key. Unlike ``rand``, it does not depend
on row order or partitioning, so a retried task produces the same values. Values generated with
different salts are independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 1

_DOUBLE_BITS = 53


def random_int64(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer for each key."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)`` for each key."""
    bits = F.shiftrightunsigned(random_int64(seed, salt, *keys), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, size)`` for each key."""
    return F.pmod(random_int64(seed, salt, *keys), F.lit(size))
