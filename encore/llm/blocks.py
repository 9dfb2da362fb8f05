"""Comparing the members of buckets of any size in bounded tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_blocks(members: DataFrame, sizes: DataFrame, member: str, block_rows: int) -> DataFrame:
    """Copy the members of each bucket so that any two of them meet in exactly one block pair.

    ``members`` has a column ``bucket``; ``sizes`` has ``bucket`` and its number
    of members ``bucket_rows``, and buckets that it lacks are left out.  A bucket
    of up to ``block_rows`` members is one block; a larger one is dealt into
    blocks by a hash of ``member``, and each pair of blocks meets once.  Adds
    ``block`` (the member's own), ``block_a`` and ``block_b``: compare two rows
    of a block pair if their own blocks are its a and b.
    """
    n = F.ceil(F.col("bucket_rows") / block_rows).cast("int")
    own = F.pmod(F.xxhash64(F.lit(block_rows), member), F.col("_n")).cast("int")
    return (
        members.join(sizes, "bucket")
        .withColumn("_n", n)
        .withColumn("block", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
        .withColumns({"block_a": F.least("block", "_other"), "block_b": F.greatest("block", "_other")})
        .drop("_n", "_other", "bucket_rows")
    )
