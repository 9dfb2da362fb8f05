"""Reproducible train / validation / test parts and cross-validation folds.

A row's part depends only on its own key through ``md5(seed|user|song)``
(see :mod:`encore.functions.hashing`), so the split is the same on any
partitioning, needs no shuffle and can be stated in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import hash_fraction

SPLIT_SEED = "42"
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.08
CV_SEED = "cv"
CV_FOLDS = 3


def assign_parts(
    pruned: DataFrame,
    seed: str = SPLIT_SEED,
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
) -> DataFrame:
    """(user_id, song_id, play_count, part) with part 'test', 'validation' or 'train'."""
    x = hash_fraction(seed, "user_id", "song_id")
    part = (
        F.when(x < test_share, "test")
        .when(x < test_share + validation_share, "validation")
        .otherwise("train")
    )
    return pruned.select("user_id", "song_id", "play_count", part.alias("part"))


def assign_folds(pruned: DataFrame, folds: int = CV_FOLDS, seed: str = CV_SEED) -> DataFrame:
    """Ratings (non-null play counts) with ``fold`` in 0..folds-1."""
    x = hash_fraction(seed, "user_id", "song_id")
    return pruned.where(F.col("play_count").isNotNull()).select(
        "user_id",
        "song_id",
        F.col("play_count").cast("bigint").alias("rating"),
        F.floor(x * folds).cast("int").alias("fold"),
    )


def per_model_train(ratings: DataFrame, folds: int = CV_FOLDS) -> DataFrame:
    """Each rating once per fold model that trains on it (every fold but its own).

    All fold models are then fitted by one set of grouped jobs keyed by
    ``model`` instead of one pass per fold.
    """
    others = F.filter(F.array(*[F.lit(f) for f in range(folds)]), lambda m: m != F.col("fold"))
    return ratings.select("user_id", "song_id", "rating", F.explode(others).alias("model"))


def common_keys(parts: DataFrame) -> DataFrame:
    """Per part: users and songs shared with train, their cells, and stored rows on them.

    For 'train' every user and song with a train row counts; for a held-out
    part a user (song) counts when it has a row there and in train.  The key
    lists are joined back to the plays with left-semi joins.
    """
    train = parts.where(F.col("part") == "train")
    train_users = train.select("user_id").distinct()
    train_songs = train.select("song_id").distinct()
    with_user = parts.join(train_users, "user_id", "left_semi")
    with_song = parts.join(train_songs, "song_id", "left_semi")
    users = with_user.groupBy("part").agg(F.countDistinct("user_id").alias("users"))
    songs = with_song.groupBy("part").agg(F.countDistinct("song_id").alias("songs"))
    stored = (
        with_user.join(train_songs, "song_id", "left_semi")
        .groupBy("part")
        .agg(F.count(F.lit(1)).alias("stored"))
    )
    return (
        users.join(songs, "part")
        .join(stored, "part")
        .select(
            "part",
            "users",
            "songs",
            (F.col("users") * F.col("songs")).alias("cells"),
            "stored",
        )
    )
