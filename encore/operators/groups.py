"""Listener taste groups over the dense top block, and what each group likes.

The block is the top users x top songs matrix (:func:`encore.operators.matrix.dense_block`),
bounded by its two parameters (100 x 100 by default), so per-user vectors of
block cells are small and each k-means fit fits in one task.
Group summaries are grouped aggregations and per-group rankings over the
block cells.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import top_n_per_group

ELBOW_KS = tuple(range(2, 47, 4))
TIE_DECIMALS = 12


def user_cells(block: DataFrame) -> DataFrame:
    """(user_id, cells): each block user's play counts in song id order."""
    cells = F.sort_array(F.collect_list(F.struct("song_id", F.col("play_count").cast("double").alias("v"))))
    return block.groupBy("user_id").agg(cells.alias("_cells")).select(
        "user_id", F.transform("_cells", lambda c: c["v"]).alias("cells")
    )


def user_vectors(block: DataFrame) -> DataFrame:
    """(user_id, features): the block cells as an ML vector."""
    return user_cells(block).select("user_id", array_to_vector("cells").alias("features"))


def _seed_centers(x: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Greedy k-means++ start: each new center is the best of a few distance-weighted draws."""
    trials = 2 + int(np.log(k))
    centers = [x[rng.integers(len(x))]]
    closest = ((x - centers[0]) ** 2).sum(1)
    for _ in range(1, k):
        total = closest.sum()
        if total <= 0:
            centers.append(x[rng.integers(len(x))])
            continue
        cand = rng.choice(len(x), size=trials, p=closest / total)
        dist = np.minimum(closest[None, :], ((x[None, :, :] - x[cand][:, None, :]) ** 2).sum(-1))
        pick = int(dist.sum(1).argmin())
        centers.append(x[cand[pick]])
        closest = dist[pick]
    return np.asarray(centers, dtype=float)


def _lloyd_best(x: np.ndarray, k: int, rng: np.random.Generator, starts: int, max_iter: int) -> np.ndarray:
    """Labels of the best of ``starts`` k-means++ started Lloyd runs, each to convergence."""
    k = max(1, min(k, len(np.unique(x, axis=0))))
    best_cost, best_lab = np.inf, None
    for _ in range(starts):
        c = _seed_centers(x, k, rng)
        lab = None
        for _ in range(max_iter):
            new = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            if lab is not None and np.array_equal(new, lab):
                break
            lab = new
            c = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        cost = sum(((x[lab == j] - c[j]) ** 2).sum() for j in range(k))
        if cost < best_cost:
            best_cost, best_lab = cost, lab
    return best_lab


def kmeans_groups_many(
    block: DataFrame, ks: tuple[int, ...], seed: int = 7, starts: int = 40, max_iter: int = 300
) -> DataFrame:
    """(k, user_id, group) for every k: best of ``starts`` k-means runs over the block users.

    The block is bounded by its parameters (100 x 100 cells by default), so
    each k is one task that holds the whole block: the user rows are
    replicated once per k and ``applyInPandas`` runs the restarts of all k in
    parallel.  Spark ML's k-means would spend a cluster job per iteration on
    a hundred rows, dozens of times per k.
    """
    cells = user_cells(block)
    per_k = cells.select("user_id", "cells", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["k"].iloc[0])
        pdf = pdf.sort_values("user_id")
        x = np.stack(pdf["cells"].to_numpy()).astype(float)
        lab = _lloyd_best(x, k, np.random.default_rng([seed, k]), starts, max_iter)
        return pd.DataFrame({"k": k, "user_id": pdf["user_id"].to_numpy(), "group": lab.astype("int32")})

    return per_k.groupBy("k").applyInPandas(fit, "k int, user_id string, group int")


def kmeans_groups(block: DataFrame, k: int, seed: int = 7, starts: int = 40) -> DataFrame:
    """(user_id, group): the best k-means grouping of the block users into at most k groups."""
    return kmeans_groups_many(block, (k,), seed, starts).select("user_id", "group")


def group_sse(block: DataFrame, groups: DataFrame) -> DataFrame:
    """One row: sum over users of the squared distance to their group's mean vector."""
    cells = block.join(groups, "user_id")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    means = cells.groupBy("group", "song_id").agg(F.sum("play_count").alias("_sum")).join(sizes, "group").select(
        "group", "song_id", (F.col("_sum") / F.col("size")).alias("mean")
    )
    dist = cells.join(means, ["group", "song_id"]).select(F.pow(F.col("play_count") - F.col("mean"), 2).alias("d"))
    return dist.agg(F.coalesce(F.sum("d"), F.lit(0.0)).alias("sse"))


def elbow(block: DataFrame, ks: tuple[int, ...] = ELBOW_KS, seed: int = 7) -> DataFrame:
    """(k, sse) for each k: within-group squared distance of its k-means grouping."""
    grouped = kmeans_groups_many(block, ks, seed)
    cells = block.join(grouped, "user_id")
    means = cells.groupBy("k", "group", "song_id").agg(F.avg("play_count").alias("mean"))
    dist = cells.join(means, ["k", "group", "song_id"]).select(
        "k", F.pow(F.col("play_count") - F.col("mean"), 2).alias("d")
    )
    return dist.groupBy("k").agg(F.sum("d").alias("sse")).select(F.col("k").cast("int").alias("k"), "sse")


def _group_cells(block: DataFrame, groups: DataFrame) -> DataFrame:
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return block.join(groups, "user_id").join(sizes, "group")


def profiles(block: DataFrame, groups: DataFrame, n_songs: int = 40, n_users: int = 30) -> DataFrame:
    """Per group: top songs by mean cell and top users by block songs played."""
    cells = _group_cells(block, groups)
    songs = cells.groupBy("group", "song_id", "group_size").agg(
        (F.sum("play_count") / F.first("group_size")).alias("value")
    )
    songs = top_n_per_group(songs, n_songs, ["group"], [F.desc("value"), F.asc("song_id")]).select(
        "group", F.lit("song").alias("kind"), "rank", F.col("song_id").alias("id"), "value", "group_size"
    )
    users = cells.groupBy("group", "user_id", "group_size").agg(
        F.count(F.when(F.col("play_count") > 0, 1)).cast("double").alias("value")
    )
    users = top_n_per_group(users, n_users, ["group"], [F.desc("value"), F.asc("user_id")]).select(
        "group", F.lit("user").alias("kind"), "rank", F.col("user_id").alias("id"), "value", "group_size"
    )
    return songs.unionByName(users).select(
        F.col("group").cast("int").alias("group"), "kind", F.col("rank").cast("int").alias("rank"), "id", "value",
        F.col("group_size").cast("bigint").alias("group_size"),
    )


def drill(block: DataFrame, groups: DataFrame, group: int = 0, n_songs: int = 300, n_users: int = 75) -> DataFrame:
    """One group's songs by listeners with a play and users by songs played."""
    heard = block.join(groups.where(F.col("group") == group), "user_id").where(F.col("play_count") > 0)
    songs = heard.groupBy("song_id").agg(F.count(F.lit(1)).alias("value"))
    songs = top_n_per_group(songs.withColumn("_g", F.lit(0)), n_songs, ["_g"], [F.desc("value"), F.asc("song_id")])
    users = heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("value"))
    users = top_n_per_group(users.withColumn("_g", F.lit(0)), n_users, ["_g"], [F.desc("value"), F.asc("user_id")])
    return songs.select(F.lit("song").alias("kind"), "rank", F.col("song_id").alias("id"), "value").unionByName(
        users.select(F.lit("user").alias("kind"), "rank", F.col("user_id").alias("id"), "value")
    ).select("kind", F.col("rank").cast("int").alias("rank"), "id", F.col("value").cast("bigint").alias("value"))


def recommend_by_group_mean(block: DataFrame, groups: DataFrame, n: int = 20) -> DataFrame:
    """Per block user: unplayed block songs by their group's mean cell, then song id."""
    cells = _group_cells(block, groups)
    means = cells.groupBy("group", "song_id").agg((F.sum("play_count") / F.first("group_size")).alias("group_mean"))
    unplayed = cells.where(F.col("play_count") == 0).select("user_id", "group", "song_id")
    cand = unplayed.join(means, ["group", "song_id"])
    order = [F.desc(F.round("group_mean", TIE_DECIMALS)), F.asc("song_id")]
    ranked = top_n_per_group(cand, n, ["user_id"], order)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", "group_mean")
