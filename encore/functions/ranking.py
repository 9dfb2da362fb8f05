"""Top-n selection with a fixed total order.

Every ranking ends its order with unique key columns, so ties never depend on
partitioning.  ``top_n`` sorts with a limit, which Spark plans as
``TakeOrderedAndProject`` for any ``n``: each task keeps its own n best rows and
only those are merged.  The ranks are then numbered over the n rows that are left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest key list hinted for broadcast: a row of ids takes about 100 bytes, so
# 10 MB.  Beyond it Spark's own size estimate and adaptive execution decide.
BROADCAST_ROW_BOUND = 100_000


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n(df: DataFrame, n: int, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` under ``order`` with a 1-based ``rank_col``."""
    best = df.orderBy(*_cols(order)).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_n_per_group(
    df: DataFrame,
    n: int,
    group: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows per group; Spark applies a per-task group limit first."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast for a side whose row count is bounded by ``max_rows``.

    The bound is a parameter of the job (a top-n list), not an estimate.  When
    it is too large to ship to every executor the hint is left out and the
    planner chooses by statistics.
    """
    if max_rows <= BROADCAST_ROW_BOUND:
        return F.broadcast(df)
    return df
