"""Deterministic pseudorandom values.

Each value is a hash of the seed and the row's key. Unlike `rand(seed)`, it does not depend on row order or
partitioning, so a task retried after an executor failure produces the same values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from respframe.functions import ColumnLike


def seeded_hash(seed: int, salt: str, *key: ColumnLike) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values for the same seed."""
    return F.xxhash64(F.lit(f"{salt}/{seed}"), *key)


def seeded_uniform(seed: int, salt: str, *key: ColumnLike) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, salt, *key), 11) / float(2**53)
