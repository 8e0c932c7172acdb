"""Deterministic sampling for spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, size: int, seed: int, key: str = "id") -> DataFrame:
    """Sample ``size`` rows without replacement by taking the smallest seeded key hashes.

    The sample depends on the keys, not on row order or partitioning, and each task emits only
    its local top ``size`` rows.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), key), key).limit(size)
