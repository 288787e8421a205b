"""Deterministic pseudorandom values derived from a seed, a salt and key columns.

``rand`` and ``uuid`` depend on how rows are partitioned and ordered. These functions hash their
keys instead, so results are reproducible across clusters and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_FRACTION_BITS = 53


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys. Different salts give independent values."""
    return F.xxhash64(F.lit(seed).cast("long"), F.lit(salt), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(seeded_hash(seed, salt, *keys), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)
