"""The four top-n lists of the listening report.

Listeners are ranked from the clean plays, songs and artists from the played
songs with their totals (``Listening.songs``), so no list joins single plays with
the catalogue.  Each takes the first n under a total order that ends in the
list's id columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import top_n
from encore.functions.text import first_chars

SHORT_TITLE_CHARS = 20
LIST_COLUMNS = ["list", "rank", "user_id", "song_id", "title", "artist_name", "value"]


def _rank_int(df: DataFrame) -> DataFrame:
    return df.withColumn("rank", F.col("rank").cast("int"))


def top_active_listeners(plays: DataFrame, n: int = 10) -> DataFrame:
    """Users with most rows carrying a play count (rows, not summed plays).

    The count keeps the column name ``play_count``.
    """
    per_user = plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count("play_count").alias("play_count")
    )
    return _rank_int(top_n(per_user, n, [F.desc("play_count"), F.asc("user_id")])).select("rank", "user_id", "play_count")


def top_artists(songs: DataFrame, n: int = 10) -> DataFrame:
    """Artists (exact text) with the largest summed play count."""
    per_artist = songs.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(
        F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("play_count")
    )
    ranked = top_n(per_artist, n, [F.desc("play_count"), F.asc("artist_name")])
    return _rank_int(ranked).select("rank", "artist_name", "play_count")


def top_played_songs(songs: DataFrame, n: int = 10) -> DataFrame:
    """(title, artist) pairs with the largest summed play count; ids sharing both merge."""
    per_song = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).groupBy(
        "title", "artist_name"
    ).agg(F.coalesce(F.sum("play_count"), F.lit(0)).cast("bigint").alias("play_count"))
    ranked = top_n(per_song, n, [F.desc("play_count"), F.asc("title"), F.asc("artist_name")])
    return _rank_int(ranked).select(
        "rank", "title", "artist_name", first_chars("title", SHORT_TITLE_CHARS).alias("short_title"), "play_count"
    )


def top_songs_by_listeners(songs: DataFrame, n: int = 10) -> DataFrame:
    """Songs with most listeners (rows with a user id), with title and artist."""
    named = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
    ranked = top_n(named, n, [F.desc("listeners"), F.asc("song_id")])
    return _rank_int(ranked).select("rank", "song_id", "title", "artist_name", "listeners")


def all_top_lists(plays: DataFrame, songs: DataFrame, n: int = 10) -> DataFrame:
    """The four lists in one long table; columns a list does not use are null."""
    s = F.lit(None).cast("string")
    active = top_active_listeners(plays, n).select(
        F.lit("active_listeners").alias("list"), "rank", "user_id", s.alias("song_id"), s.alias("title"),
        s.alias("artist_name"), F.col("play_count").alias("value"),
    )
    artists = top_artists(songs, n).select(
        F.lit("artists").alias("list"), "rank", s.alias("user_id"), s.alias("song_id"), s.alias("title"),
        "artist_name", F.col("play_count").alias("value"),
    )
    played = top_played_songs(songs, n).select(
        F.lit("played_songs").alias("list"), "rank", s.alias("user_id"), s.alias("song_id"), "title",
        "artist_name", F.col("play_count").alias("value"),
    )
    listened = top_songs_by_listeners(songs, n).select(
        F.lit("listened_songs").alias("list"), "rank", s.alias("user_id"), "song_id", "title", "artist_name",
        F.col("listeners").alias("value"),
    )
    return active.unionByName(artists).unionByName(played).unionByName(listened).select(*LIST_COLUMNS)
