"""Faults in the raw listening tables, row by row.

Ids are compared after trimming, null equal to null.  The first row of every key
comes from a grouped aggregation, which Spark combines before the shuffle, and is
joined back, so a key that fills a large part of a table stays spread over tasks.
Repeated pairs and unknown songs among the plays are found first and stored; as
there are few of them in most deliveries, the plays themselves then stay in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import strip_blanks
from encore.operators.clean import SONG_DETAILS
from encore.sources.sinks import stored
from encore.sources.tables import SRC_FILE, SRC_POS

PLAY_FAULTS = ("null_id", "null_count", "padded_id", "repeated_pair", "conflicting_pair", "unknown_song")
CATALOGUE_FAULTS = ("padded_id", "repeated_song", "conflicting_song")


def _with_first(rows: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """``rows`` with ``first``: the order and payload columns of the first row of the same ``keys``."""
    named = [F.col(k).alias(f"_{k}") for k in keys]
    first = rows.groupBy(*named).agg(F.min(F.struct(*order, *payload)).alias("first"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return rows.join(first, same).drop(*[f"_{k}" for k in keys])


def _named(faults: dict[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in faults.items()])).alias("faults")


def play_faults(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Raw play rows with ``faults``, the names of the :data:`PLAY_FAULTS` that each one has."""
    trimmed = plays.withColumns({"user": strip_blanks("user_id"), "song": strip_blanks("song_id")})
    first = F.min(F.struct("ordinal", "play_count")).alias("first")
    pairs = trimmed.repartition("user").groupBy(F.col("user").alias("_user"), F.col("song").alias("_song")).agg(first, F.count("*").alias("rows"))
    several = stored(pairs.where(F.col("rows") > 1).drop("rows"))
    same = F.col("user").eqNullSafe(F.col("_user")) & F.col("song").eqNullSafe(F.col("_song"))
    listed = catalogue.select(strip_blanks("song_id").alias("song"))
    played = trimmed.where(F.col("song").isNotNull()).select("song").distinct()
    unknown = stored(played.join(listed, "song", "left_anti")).withColumn("unknown", F.lit(True))
    rows = trimmed.join(several, same, "left").join(unknown, "song", "left")
    repeated = F.col("ordinal") != F.col("first.ordinal")
    missing = F.col("user_id").isNull() | F.col("song_id").isNull()
    return rows.select(*plays.columns, _named({
        "null_id": missing,
        "null_count": F.col("play_count").isNull(),
        "padded_id": (F.col("user") != F.col("user_id")) | (F.col("song") != F.col("song_id")),
        "repeated_pair": repeated,
        "conflicting_pair": repeated & ~F.col("play_count").eqNullSafe(F.col("first.play_count")),
        "unknown_song": F.col("unknown").isNotNull(),
    }))


def catalogue_faults(catalogue: DataFrame) -> DataFrame:
    """Raw catalogue rows with ``faults``, the names of the :data:`CATALOGUE_FAULTS` that each one has."""
    trimmed = catalogue.withColumn("song", strip_blanks("song_id"))
    rows = _with_first(trimmed, ["song"], [SRC_FILE, SRC_POS], SONG_DETAILS)
    repeated = (F.col(SRC_FILE) != F.col(f"first.{SRC_FILE}")) | (F.col(SRC_POS) != F.col(f"first.{SRC_POS}"))
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"first.{c}")) for c in SONG_DETAILS])
    return rows.select("song_id", *SONG_DETAILS, _named({
        "padded_id": F.col("song") != F.col("song_id"), "repeated_song": repeated, "conflicting_song": repeated & differs,
    }))


def count_faults(faulty: DataFrame, table: DataFrame, table_name: str, names: tuple[str, ...]) -> DataFrame:
    """(table_name, fault, rows, total) from the ``faulty`` rows of ``table``, also for faults that no row has."""
    found = faulty.agg(*[F.count_if(F.array_contains("faults", name)).alias(name) for name in names])
    counts = found.crossJoin(table.agg(F.count(F.lit(1)).alias("total")))  # one row each
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("fault"), F.col(name).alias("rows")) for name in names]))
    return counts.select("total", each.alias("f")).select(F.lit(table_name).alias("table_name"), "f.fault", "f.rows", "total")
