"""Cleaning of the raw listening tables.

Repeated keys are removed by keeping the *first* row: the smallest ``ordinal``
for plays, the first row in file order for the catalogue.  This is written as
``groupBy(key).agg(min(struct(order, payload...)))`` rather than a
``row_number`` window: the aggregate is combined map-side, so a key repeated
millions of times is reduced inside each task before the shuffle, and the
result does not depend on how rows are spread over partitions.  ``groupBy``
treats null keys as equal, which is the rule for repeated pairs with a missing
id.

Plays are first brought together by listener.  Their pairs hardly ever repeat, so
combining them earlier saves nothing, while rows of one listener side by side
compress well on the way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.text import strip_blanks
from encore.sources.tables import SRC_FILE, SRC_POS

CATALOGUE_COLUMNS = ["song_id", "title", "release", "artist_name", "year"]
PLAY_COLUMNS = ["ordinal", "user_id", "song_id", "play_count"]
SONG_DETAILS = ["title", "release", "artist_name", "year"]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    picked = F.min(F.struct(*[F.col(c) for c in list(order) + list(payload)])).alias("_first")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + list(payload)])


def trim_ids(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: strip_blanks(c) for c in cols})


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """Trim ``song_id`` and keep the first row per trimmed id in file order.

    ``raw`` must carry the file-order columns of ``read_song_catalogue``.  Only
    ``song_id`` is trimmed; the other columns come unchanged from the kept row.
    """
    trimmed = trim_ids(raw, ["song_id"])
    first = keep_first(trimmed, ["song_id"], [SRC_FILE, SRC_POS], SONG_DETAILS)
    return first.select(*CATALOGUE_COLUMNS)


def clean_plays(raw: DataFrame) -> DataFrame:
    """Trim both ids, then keep the smallest-ordinal row per (user_id, song_id)."""
    trimmed = trim_ids(raw, ["user_id", "song_id"]).repartition("user_id")
    first = keep_first(trimmed, ["user_id", "song_id"], ["ordinal"], ["play_count"])
    return first.select(*PLAY_COLUMNS)


def plays_dedup_before_trim(raw: DataFrame) -> DataFrame:
    """The original cleaning order: drop repeated raw pairs, then trim ``song_id``.

    Ids are compared exactly as stored, so two rows whose song ids differ only
    by surrounding blanks both survive and become equal after trimming.
    ``user_id`` is left as stored.
    """
    first = keep_first(raw, ["user_id", "song_id"], ["ordinal"], ["play_count"])
    return trim_ids(first, ["song_id"]).select(*PLAY_COLUMNS)


def duplicate_pairs(raw: DataFrame) -> DataFrame:
    """Listener-song pairs with more than one row after trimming ids.

    rows = number of rows, counts = distinct non-null play counts among them,
    first_ordinal = smallest ordinal.  Empty means every pair is unique; a
    matrix build calls :func:`assert_unique_pairs` which fails otherwise.
    """
    trimmed = trim_ids(raw, ["user_id", "song_id"]).where(
        F.col("user_id").isNotNull() & F.col("song_id").isNotNull()
    )
    grouped = trimmed.groupBy("user_id", "song_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("play_count").alias("counts"),
        F.min("ordinal").alias("first_ordinal"),
    )
    return grouped.where(F.col("rows") > 1)


class DuplicatePairsError(ValueError):
    """Raised when a listener-song pair occurs more than once in a matrix input."""


def assert_unique_pairs(plays: DataFrame, user_col: str = "user_id", song_col: str = "song_id") -> None:
    """Fail when any (user, song) pair of ``plays`` occurs twice.

    Equal pairs have equal hashes, so the long ids only travel if a hash occurs twice.
    """
    if plays.groupBy(F.xxhash64(user_col, song_col).alias("pair")).count().where(F.col("count") > 1).isEmpty():
        return
    dup = plays.groupBy(user_col, song_col).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        sample = ", ".join(f"({r[user_col]}, {r[song_col]}) x{r['count']}" for r in dup)
        raise DuplicatePairsError(f"repeated listener-song pairs in the play matrix: {sample}")


def plays_with_details(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join of plays to the clean catalogue on ``song_id``.

    The catalogue has one row per song, so the join never adds rows; a play
    without a catalogue row (or with a null song id) keeps null details.  The
    planner broadcasts the catalogue when its size estimate allows and
    otherwise sort-merge joins, with adaptive execution splitting the
    partition of a very popular song.
    """
    return plays.join(catalogue, "song_id", "left").select(*PLAY_COLUMNS, *SONG_DETAILS)


def played_songs(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(song_id, title, artist_name, play_count, listeners): every played song with its summed plays and rows with a user.

    Plays are added up before the join, so that songs meet the catalogue and not their plays.
    """
    per_song = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.sum("play_count").alias("play_count"), F.count("user_id").alias("listeners")
    )
    return per_song.join(catalogue, "song_id", "left").select("song_id", "title", "artist_name", "play_count", "listeners")
