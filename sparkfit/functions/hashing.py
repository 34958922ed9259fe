"""Portable hashing: the same numbers in Spark, DuckDB or any engine with MD5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(salt: str, value: Column | str) -> Column:
    """First 8 hex digits of md5('salt:value') read as an unsigned 32-bit integer (bigint).

    Folds and draws built on it do not depend on partitioning, row order or engine.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = F.concat(F.lit(f"{salt}:"), value.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def hash_bucket(salt: str, value: Column | str, buckets: int | Column) -> Column:
    """portable_hash(salt, value) mod buckets."""
    buckets = F.lit(buckets) if isinstance(buckets, int) else buckets
    return F.pmod(portable_hash(salt, value), buckets)
