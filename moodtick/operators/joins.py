"""Join and partitioning helpers: broadcasts only behind a measured size,
and parallelism for CPU-heavy stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (watchlist, contract ladders, lexicon) hold tens to
# hundreds of rows and do not grow with the data.  Above this many rows a side
# is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is measured small.

    Larger sides are returned unchanged, so the join falls back to a shuffle
    (or to AQE's own runtime size check).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread a CPU-heavy stage over every core when its input has fewer
    partitions than the cluster has task slots.

    Large inputs arrive in thousands of splits and are returned unchanged, so
    this never adds a shuffle at scale; a small input held in one file gets a
    round-robin repartition so scoring or JSON parsing does not run in a
    single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
