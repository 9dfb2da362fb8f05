"""Reproducible pseudo-random numbers from row keys.

Splits and folds use ``md5(seed | key ...)``: the value depends only on the
row's own keys, never on partitioning, row order or executor count, and the
same rule is easy to state in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_prefix_fraction(text: Column, digits: int = 4) -> Column:
    """First ``digits`` lower-case hex digits of md5(text) as a number in [0, 1)."""
    prefix = F.substring(F.md5(text), 1, digits)
    return F.conv(prefix, 16, 10).cast("double") / float(16**digits)


def hash_fraction(seed: str, *keys: str | Column, digits: int = 4) -> Column:
    """x = md5(seed + '|' + key1 + '|' + key2 ...) prefix as a fraction of 16**digits."""
    parts = [F.lit(str(seed))] + [F.col(k) if isinstance(k, str) else k for k in keys]
    return hex_prefix_fraction(F.concat_ws("|", *[p.cast("string") for p in parts]), digits)
