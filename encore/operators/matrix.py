"""The listener-by-song play matrix in long sparse form, and its dense top block.

The matrix is never pivoted: a row per stored (user, song) cell, absent cells
mean 0.  Row and column numbers come from :func:`dense_positions`, which sorts
ids with range partitioning instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ordinals import dense_positions
from encore.functions.ranking import bounded_broadcast, top_n
from encore.operators.clean import assert_unique_pairs

BLOCK_SONGS = 100
BLOCK_USERS = 100


def interaction_matrix(plays: DataFrame, check_unique: bool = True) -> DataFrame:
    """(user_id, song_id, play_count, user_ordinal, song_ordinal) for known ids.

    Null play counts read as 0 and zero cells stay as rows.  The build fails
    when a pair occurs twice, since the matrix would be ambiguous.
    """
    known = plays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).select(
        "user_id", "song_id", F.coalesce(F.col("play_count"), F.lit(0)).cast("bigint").alias("play_count")
    )
    if check_unique:
        assert_unique_pairs(known)
    users = dense_positions(known, "user_id", "user_ordinal")
    songs = dense_positions(known, "song_id", "song_ordinal")
    return known.join(users, "user_id").join(songs, "song_id").select(
        "user_id", "song_id", "play_count", "user_ordinal", "song_ordinal"
    )


def id_ordinals(plays: DataFrame) -> DataFrame:
    """kind 'user' / 'song', id and its 0-based position in sorted id order.

    Rows with a null user are left out before both id lists are taken.
    """
    with_user = plays.where(F.col("user_id").isNotNull())
    users = dense_positions(with_user, "user_id").select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "ordinal")
    songs = dense_positions(with_user, "song_id").select(F.lit("song").alias("kind"), F.col("song_id").alias("id"), "ordinal")
    return users.unionByName(songs)


def most_heard_songs(pruned: DataFrame, n: int = BLOCK_SONGS) -> DataFrame:
    """Songs of the pruned plays with most rows (each row is one listener), ties by id."""
    per_song = pruned.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"))
    ranked = top_n(per_song, n, [F.desc("listeners"), F.asc("song_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "song_id", "listeners")


def most_engaged_users(pruned: DataFrame, songs: DataFrame, n: int = BLOCK_USERS, max_songs: int = BLOCK_SONGS) -> DataFrame:
    """Users with most pruned rows on ``songs``, ties by id; users with none are not listed."""
    on_songs = pruned.join(bounded_broadcast(songs.select("song_id"), max_songs), "song_id", "left_semi")
    per_user = on_songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("songs"))
    ranked = top_n(per_user, n, [F.desc("songs"), F.asc("user_id")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_id", "songs")


def dense_block(pruned: DataFrame, n_songs: int = BLOCK_SONGS, n_users: int = BLOCK_USERS) -> DataFrame:
    """Every (top user, top song) cell of the block, absent or null cells as 0.

    The song list is bounded by ``n_songs``; it is turned into one sorted array
    by a scalar subquery and exploded per top user, then the stored cells are
    attached by a left join on the pair.
    """
    songs = most_heard_songs(pruned, n_songs).select("song_id")
    users = most_engaged_users(pruned, songs, n_users, n_songs).select("user_id")
    song_array = songs.select(F.sort_array(F.collect_list("song_id"))).scalar()
    cells = users.select("user_id", F.explode(song_array).alias("song_id"))
    stored = pruned.select("user_id", "song_id", "play_count")
    return cells.join(stored, ["user_id", "song_id"], "left").select(
        "user_id", "song_id", F.coalesce(F.col("play_count"), F.lit(0)).cast("bigint").alias("play_count")
    )
