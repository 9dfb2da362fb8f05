"""Running totals within groups of any size.

A window over a whole group would bring a hot group into one task.  Here each
group is dealt into about sqrt(rows) chunks by a hash of the ordering columns:
one window runs inside the chunks, another over one total per chunk, and both
stay near sqrt(rows) long whatever the group's share of the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], order: list[str], size: str | Column, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``size`` over all earlier rows of the row's group.

    The order inside a group is fixed by the values of ``order``, so reruns
    agree; rows that tie in all of them follow each other in any order.  ``df``
    is read three times: pass a checkpointed or stored table.  Null group
    values form a group of their own; an empty table stays empty.
    """
    chunks = math.isqrt(df.count()) + 1
    dealt = df.withColumns(
        {
            "_size": F.lit(size) if isinstance(size, int) else F.col(size) if isinstance(size, str) else size,
            "_chunk": F.pmod(F.xxhash64(*order), F.lit(chunks)),
        }
    )
    before = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(*before)
    across = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(*before)
    totals = dealt.groupBy(*group, "_chunk").agg(F.sum("_size").alias("_total"))
    starts = totals.select(
        *[F.col(g).alias(f"_start_{g}") for g in group],
        F.col("_chunk").alias("_start_chunk"),
        F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_start"),
    )
    same = F.col("_chunk") == F.col("_start_chunk")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_start_{g}"))
    summed = dealt.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    return summed.join(starts, same).select(*df.columns, (F.col("_start") + F.col("_inside")).cast("bigint").alias(out))
