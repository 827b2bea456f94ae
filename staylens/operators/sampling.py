"""Repeatable, partition-independent random choices keyed by a seed and a row key.

Spark's ``rand`` and ``randomSplit`` depend on partitioning and row order. These helpers hash
the seed with the key instead, so a row's side, fold or sample membership depends only on
(seed, key) and is reproduced exactly by any later job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def unit_hash(seed: int, salt: str, *keys: str) -> Column:
    """A value in [0, 1) that is a fixed function of (seed, salt, keys)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def split_side(seed: int = 42, test_fraction: float = 0.2, key: str = "id") -> Column:
    """'test' for a seeded ``test_fraction`` of keys, else 'train'."""
    return F.when(unit_hash(seed, "split", key) < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def fold_of(seed: int = 42, folds: int = 5, key: str = "id") -> Column:
    """Fold number in 0..folds-1 from a hash independent of the train/test hash."""
    return F.floor(unit_hash(seed, "fold", key) * folds).cast("int")


def seeded_sample(df: DataFrame, k: int, seed: int = 42, keys: tuple = ("id",)) -> DataFrame:
    """min(k, N) rows chosen without replacement, each with equal chance, by the smallest
    hash of (seed, keys). A distributed top-k: every task keeps only its k best rows."""
    h = F.xxhash64(F.lit(seed), F.lit("sample"), *[F.col(c) for c in keys])
    return df.withColumn("__h", h).orderBy("__h", *keys).limit(k).drop("__h")
