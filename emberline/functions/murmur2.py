"""Keyed-producer partitioning: the 32-bit murmur2 hash of the key's UTF-8 bytes.

This is the hash a Kafka producer's default partitioner applies to record keys
(seed 0x9747b28c, multiplier 0x5bd1e995, shift 24), so records written here land
in the same partitions a producer would choose. It runs as a vectorized pandas
UDF; callers apply it to distinct keys and join the result back, so the Python
work grows with the number of keys, not rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED = 0x9747B28C
M = 0x5BD1E995
R = 24
MASK = 0xFFFFFFFF


def murmur2(data: bytes) -> int:
    """Signed 32-bit murmur2 of ``data``."""
    length = len(data)
    h = (SEED ^ length) & MASK
    full = length - length % 4
    for i in range(0, full, 4):
        k = data[i] | (data[i + 1] << 8) | (data[i + 2] << 16) | (data[i + 3] << 24)
        k = (k * M) & MASK
        k ^= k >> R
        k = (k * M) & MASK
        h = (h * M) & MASK
        h ^= k
    tail = length % 4
    if tail == 3:
        h ^= data[full + 2] << 16
    if tail >= 2:
        h ^= data[full + 1] << 8
    if tail >= 1:
        h ^= data[full]
        h = (h * M) & MASK
    h ^= h >> 13
    h = (h * M) & MASK
    h ^= h >> 15
    return h - (1 << 32) if h & 0x80000000 else h


def partition_for(key: str | None, partitions: int) -> int | None:
    """Partition of a key: the hash with its sign bit cleared, modulo ``partitions``."""
    if key is None:
        return None
    return (murmur2(key.encode("utf-8")) & 0x7FFFFFFF) % partitions


def partition_udf(partitions: int):
    """Pandas UDF mapping a string key column to its partition number."""
    @F.pandas_udf(T.IntegerType())
    def _partition(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: partition_for(k, partitions)).astype("Int32")
    return _partition
