"""Join helpers that only broadcast a side after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 1_000_000


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else leave it as is.

    The count is one cheap job over a dimension table; above the bound the join stays a
    shuffle join and adaptive execution may still pick a broadcast from runtime sizes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all task slots when it has fewer partitions than slots.

    Used before per-partition Python kernels: a small table stored as one row group otherwise
    runs in a single task, while an input already split into many partitions is left alone.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df


def per_slot(df: DataFrame, tasks_per_slot: int = 4) -> DataFrame:
    """``df`` in a number of partitions that follows the task slots, not the input.

    Used where each partition returns one partial sum of fixed size: large inputs are joined into fewer
    partitions without a shuffle, so what is summed up afterwards stays bounded.
    """
    most = tasks_per_slot * df.sparkSession.sparkContext.defaultParallelism
    return spread(df).coalesce(most)
