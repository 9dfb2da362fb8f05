"""Splits, folds and the cross-validated bias predictor against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions.ranking import top_n
from encore.plans import evaluation
from tests.compare import assert_same_rows, sql_rows

CHECKED = [
    (evaluation.play_split, evaluation.PLAY_SPLIT_SQL),
    (evaluation.split_common_keys, evaluation.SPLIT_COMMON_KEYS_SQL),
    (evaluation.cv_folds, evaluation.CV_FOLDS_SQL),
    (evaluation.cv_baseline_only, evaluation.CV_BASELINE_ONLY_SQL),
    (evaluation.cv_normal_predictor, evaluation.CV_NORMAL_PREDICTOR_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql_rows(data_dir, sql))


def test_parts_cover_every_play_once(spark, sf0001):
    parts = evaluation.play_split(spark, sf0001)
    total = parts.count()
    assert parts.select("user_id", "song_id").distinct().count() == total
    shares = {r["part"]: r["count"] / total for r in parts.groupBy("part").count().collect()}
    assert set(shares) <= {"train", "validation", "test"}
    assert 0.6 < shares["train"] < 0.85


def test_top_n_never_gathers_all_rows(spark, capsys):
    top_n(spark.range(100_000), 10_000, [F.desc("id")]).explain()
    assert "TakeOrderedAndProject" in capsys.readouterr().out


def test_predictor_benchmark_table(spark, sf0001):
    rows = evaluation.rating_predictor_benchmark(spark, sf0001).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 12))
    assert {r["algorithm"] for r in rows} == {
        "baseline_only", "slope_one", "knn_basic", "knn_means", "knn_zscore", "knn_baseline",
        "normal_predictor", "matrix_factorisation", "factorisation_implicit", "nonnegative_factorisation", "coclustering",
    }
    assert all(r["test_rmse"] >= 0 for r in rows)
    assert all(r["fit_seconds"] >= 0 and r["test_seconds"] > 0 for r in rows)
    one_job = {"normal_predictor", "slope_one"}  # these learn while they predict; all others run fitting jobs of their own
    assert min(r["fit_seconds"] for r in rows if r["algorithm"] not in one_job) > 0.05
    assert [r["test_rmse"] for r in rows] == sorted(r["test_rmse"] for r in rows)
    base = {r["fold"]: r["rmse"] for r in evaluation.cv_baseline_only(spark, sf0001).collect()}
    got = next(r["test_rmse"] for r in rows if r["algorithm"] == "baseline_only")
    assert abs(got - sum(base.values()) / len(base)) < 1e-9


def test_pruning_reads_plays_that_are_cleaned_once(spark, sf0001):
    """The popularity cuts read the plays three times; the raw table must not be among what they read."""
    for plays in (evaluation.cv_folds(spark, sf0001), evaluation.play_split(spark, sf0001)):
        assert plays.inputFiles()
        assert not [f for f in plays.inputFiles() if "play_counts" in f]
