"""Listener taste groups: k-means over the top block, group profiles and group recommendations.

The block (top 100 songs by listeners, their 100 most engaged users) is
computed once per job and checkpointed, since k-means scans it many times.
Group summaries take any (user_id, group) table: by default the learned
10-means grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators.datasets import load_stored_plays, prune_plays
from encore.operators.groups import drill, elbow, kmeans_groups, profiles, recommend_by_group_mean
from encore.operators.matrix import dense_block
from encore.session import ensure_checkpoint_dir, ensure_package_on_workers, output_path
from encore.sources.sinks import read_back, write_table

DEFAULT_GROUPS = 10


def block_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the top block of the pruned plays, checkpointed."""
    ensure_checkpoint_dir(spark)
    return dense_block(prune_plays(load_stored_plays(spark, data_dir))).checkpoint(eager=True)


def learned_groups(block: DataFrame, k: int = DEFAULT_GROUPS, seed: int = 7) -> DataFrame:
    ensure_package_on_workers(block.sparkSession)
    return kmeans_groups(block, k, seed)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-group squared distance of k-means for k = 2, 6, ..., 46."""
    ensure_package_on_workers(spark)
    return elbow(block_cells(spark, data_dir))


def user_groups_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = DEFAULT_GROUPS
) -> DataFrame:
    """Group the block users into ``k`` taste groups; writes the elbow and group tables."""
    block = block_cells(spark, data_dir)
    ensure_package_on_workers(spark)
    write_table(elbow(block), output_path(spark, out_dir, "user_groups/elbow"))
    path = output_path(spark, out_dir, "user_groups/groups")
    write_table(learned_groups(block, k), path)
    return read_back(spark, path).select("user_id", "group")


def group_profiles(spark: SparkSession, data_dir: str, groups: DataFrame | None = None) -> DataFrame:
    """Per group: size, 40 songs with highest mean plays, 30 users playing most block songs."""
    block = block_cells(spark, data_dir)
    return profiles(block, groups if groups is not None else learned_groups(block))


def group_drill(spark: SparkSession, data_dir: str, group: int = 0, groups: DataFrame | None = None) -> DataFrame:
    """One group's most widely heard songs and most engaged users."""
    block = block_cells(spark, data_dir)
    return drill(block, groups if groups is not None else learned_groups(block), group)


def recommend_group_mean(spark: SparkSession, data_dir: str, groups: DataFrame | None = None, n: int = 20) -> DataFrame:
    """For every block user, ``n`` unplayed block songs by mean play count in the user's group."""
    block = block_cells(spark, data_dir)
    return recommend_by_group_mean(block, groups if groups is not None else learned_groups(block), n)
