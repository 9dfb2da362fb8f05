"""Positions of rows in a total order, without a single-partition window.

A ``row_number() over (order by ...)`` with no partition moves every row into
one task.  Here the rows are range-partitioned and sorted (``orderBy``), the
sorted table is checkpointed so its partitioning is fixed, and each row's
position is its partition's offset plus its index inside the partition.  The
offsets come from one count per partition: a table with as many rows as there
are partitions, the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir

_PART_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def ordered_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    out_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """``df`` with ``out_col`` = position of each row under ``order`` (a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    names = fixed.columns
    mid = F.monotonically_increasing_id()
    tagged = fixed.select(*names, mid.alias("_mid")).select(
        *names,
        F.shiftrightunsigned("_mid", _PART_SHIFT).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _PART_SHIFT) - 1))).alias("_idx"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *names, (F.col("_off") + F.col("_idx") + F.lit(start)).cast("bigint").alias(out_col)
    )


def dense_positions(values: DataFrame, col: str, out_col: str = "ordinal") -> DataFrame:
    """One row per distinct non-null ``col`` value with its 0-based sorted position."""
    ids = values.select(col).where(F.col(col).isNotNull()).distinct()
    return ordered_positions(ids, [F.asc(col)], out_col=out_col, start=0)
