"""Deterministic, size-bounded sampling for model fitting, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_id(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Return all rows if `row_count` is at most `limit`, otherwise sample nearly `limit` rows by hashing `id`.

    The filter runs before the limit; otherwise every task would return `limit` rows of its own.
    """
    hash_bucket = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(row_count, 1)))
    return df.filter(hash_bucket < limit).orderBy(hash_bucket, *df.columns).limit(limit)
