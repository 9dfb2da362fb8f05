"""Fitted rating predictors: held-out accuracy on ratings with a known structure and on plays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators import fitted
from encore.plans import evaluation

KINDS = ["matrix_factorisation", "factorisation_implicit", "nonnegative_factorisation", "coclustering"]
PREDICT = dict(zip(KINDS, [fitted.predict_factorised, fitted.predict_with_history, fitted.predict_nonnegative, fitted.predict_coclustered]))


def mean_rmse(ratings):
    """Per fold: RMSE of the other folds' mean rating, and the number of ratings."""
    rows = [(r["fold"], r["rating"]) for r in ratings.select("fold", "rating").collect()]
    out = {}
    for fold in {f for f, _ in rows}:
        known, own = [r for f, r in rows if f != fold], [r for f, r in rows if f == fold]
        mu = sum(known) / len(known)
        out[fold] = ((sum((r - mu) ** 2 for r in own) / len(own)) ** 0.5, len(own))
    return out


@pytest.fixture(scope="module")
def two_tastes(spark):
    """Half of the listeners give 8 to even songs and 1 to odd ones, the others the reverse."""
    cells = spark.range(60 * 40).select((F.col("id") % 60).alias("u"), F.floor(F.col("id") / 60).alias("s"))
    ratings = cells.where(F.pmod(F.xxhash64("u", "s"), F.lit(4)) > 0).select(
        F.format_string("u%02d", "u").alias("user_id"), F.format_string("s%02d", "s").alias("song_id"),
        F.when((F.col("u") + F.col("s")) % 2 == 0, 8).otherwise(1).cast("bigint").alias("rating"),
        F.pmod(F.hash("u", "s"), F.lit(3)).alias("fold"),
    )
    # a listener and a song that only the last fold knows
    return ratings.union(spark.createDataFrame([("new", "s01", 5, 2), ("u01", "unheard", 5, 2)], ratings.schema)).checkpoint()


@pytest.mark.parametrize("kind", KINDS)
def test_near_the_mean_or_better_on_plays(spark, sf0001, kind):
    expected = mean_rmse(evaluation.cv_folds(spark, sf0001))
    got = {r["fold"]: r for r in getattr(evaluation, f"cv_{kind}")(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for fold, (rmse, n) in expected.items():
        assert got[fold]["n_test"] == n
        assert got[fold]["rmse"] <= 1.05 * rmse
