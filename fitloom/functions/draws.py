"""Deterministic random numbers derived from a seed and a key.

`rand(seed)` depends on partitioning and can change when a task is retried. Hashing the key produces
the same value on any cluster and in any streaming micro-batch. Each `purpose` gets an independent
sequence, so a split and a resample that share a seed are uncorrelated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from fitloom.functions.arrays import ColumnOrName

_MANTISSA_BITS = 53


def derive_seed(seed: int, purpose: str) -> int:
    """Derive a non-negative 63-bit seed from `seed` and `purpose`."""
    digest = hashlib.blake2b(f"{seed}:{purpose}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def random_bits(key: ColumnOrName, seed: int, purpose: str) -> Column:
    """Hash each key, including null, to 64 random bits. Distinct bigint keys never collide."""
    return xxhash64(lit(derive_seed(seed, purpose)), key)


def bits_to_uniform(bits: Column) -> Column:
    """Map signed 64-bit integers to [0, 1), preserving order."""
    return shiftright(bits, 64 - _MANTISSA_BITS) * 2.0**-_MANTISSA_BITS + 0.5


def random_uniform(key: ColumnOrName, seed: int, purpose: str) -> Column:
    """Return a uniform random number in [0, 1) for each key."""
    return bits_to_uniform(random_bits(key, seed, purpose))


def random_index(key: ColumnOrName, size: int, seed: int, purpose: str) -> Column:
    """Return a uniform random integer from 1 to `size`, inclusive, for each key."""
    return pmod(random_bits(key, seed, purpose), lit(size)) + 1
