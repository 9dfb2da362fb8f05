"""The shared listening tables every analysis starts from."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ranking import bounded_broadcast, top_n
from encore.operators.clean import clean_catalogue, clean_plays, played_songs, plays_with_details
from encore.sources.sinks import stored
from encore.sources.tables import read_play_counts, read_song_catalogue

DEFAULT_N_SONGS = 10_000
DEFAULT_N_USERS = 10_000


@dataclass
class Listening:
    """Clean catalogue, clean plays and their join, all lazy DataFrames."""

    catalogue: DataFrame
    plays: DataFrame

    @property
    def details(self) -> DataFrame:
        return plays_with_details(self.plays, self.catalogue)

    @property
    def songs(self) -> DataFrame:
        return played_songs(self.plays, self.catalogue)

    @property
    def known_plays(self) -> DataFrame:
        """Clean plays whose user and song ids are both present."""
        return self.plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())


def load_listening(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Listening:
    catalogue = clean_catalogue(read_song_catalogue(spark, data_dir, fmt))
    plays = clean_plays(read_play_counts(spark, data_dir, fmt))
    return Listening(catalogue=catalogue, plays=plays)


def load_stored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean plays kept as a table, for jobs that read them several times."""
    return stored(load_listening(spark, data_dir).plays)


def top_songs_by_rows(plays: DataFrame, n_songs: int) -> DataFrame:
    """The ``n_songs`` song ids with most rows (any user, null included), ties by id."""
    counts = plays.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.count(F.lit(1)).alias("rows"))
    return top_n(counts, n_songs, [F.desc("rows"), F.asc("song_id")]).select("song_id")


def top_users_on_songs(plays: DataFrame, songs: DataFrame, n_users: int, max_songs: int) -> DataFrame:
    """The ``n_users`` non-null users with most rows on ``songs``, ties by id."""
    on_songs = plays.where(F.col("user_id").isNotNull()).join(
        bounded_broadcast(songs, max_songs), "song_id", "left_semi"
    )
    counts = on_songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    return top_n(counts, n_users, [F.desc("rows"), F.asc("user_id")]).select("user_id")


def prune_plays(
    plays: DataFrame,
    n_songs: int = DEFAULT_N_SONGS,
    n_users: int = DEFAULT_N_USERS,
) -> DataFrame:
    """Plays of the most played songs by the most active listeners of those songs.

    Top songs count every clean row with a song id; top users count their rows
    on those songs.  Both lists are bounded by their parameters, so they are
    broadcast into left-semi joins and the big play table is never shuffled
    for the filter.
    """
    songs = top_songs_by_rows(plays, n_songs)
    users = top_users_on_songs(plays, songs, n_users, n_songs)
    known = plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    return known.join(bounded_broadcast(songs, n_songs), "song_id", "left_semi").join(
        bounded_broadcast(users, n_users), "user_id", "left_semi"
    ).select("ordinal", "user_id", "song_id", "play_count")
