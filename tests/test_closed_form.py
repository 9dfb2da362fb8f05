"""Slope one and neighbour predictors against plain Python loops."""

from __future__ import annotations

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F
from encore.plans import evaluation
from tests.compare import sql_rows


def _fold(ratings, fold):
    by_user, by_song = defaultdict(dict), defaultdict(dict)
    for user, song, rating, other in ratings:
        if other != fold:
            by_user[user][song] = by_song[song][user] = float(rating)
    return by_user, by_song, [(u, s, r) for u, s, r, f in ratings if f == fold]


def _biases(by_user, by_song, mu):
    of_user, of_song = dict.fromkeys(by_user, 0.0), {}
    for _ in range(10):
        for s, rs in by_song.items():
            of_song[s] = sum(r - mu - of_user[u] for u, r in rs.items()) / (10 + len(rs))
        for u, rs in by_user.items():
            of_user[u] = sum(r - mu - of_song[s] for s, r in rs.items()) / (15 + len(rs))
    return of_user, of_song


def _slope_one(by_user, by_song, user, song):
    steps = []
    for other in by_user[user]:
        both = by_song[song].keys() & by_song[other].keys()
        if both:
            steps.append(np.mean([by_song[song][v] - by_song[other][v] for v in both]))
    return np.mean(list(by_user[user].values())) + (np.mean(steps) if steps else 0.0)


def _neighbours(by_user, by_song, user, song):
    found = []
    for v, rating in by_song[song].items():
        both = by_user[user].keys() & by_user[v].keys()
        if both:
            found.append((1 / (1 + np.mean([(by_user[user][s] - by_user[v][s]) ** 2 for s in both])), v, rating))
    return sorted(found, key=lambda x: (-x[0], x[1]))[:40]


def brute_rmse(ratings, kind):
    """RMSE per fold by the definition of each predictor."""
    out = {}
    for fold in sorted({r[3] for r in ratings}):
        by_user, by_song, asked = _fold(ratings, fold)
        mu = np.mean([r for rs in by_user.values() for r in rs.values()])
        law = {u: (np.mean(list(rs.values())), np.std(list(rs.values()))) for u, rs in by_user.items()}
        b_user, b_song = _biases(by_user, by_song, mu)
        errors = []
        for user, song, rating in asked:
            value = mu
            if user in by_user and song in by_song:
                near = [] if kind == "slope_one" else _neighbours(by_user, by_song, user, song)
                base, scale, away = {
                    "slope_one": lambda: (_slope_one(by_user, by_song, user, song), 1, None),
                    "knn_basic": lambda: (0 if near else mu, 1, lambda v, r: r),
                    "knn_means": lambda: (law[user][0], 1, lambda v, r: r - law[v][0]),
                    "knn_zscore": lambda: (*law[user], lambda v, r: (r - law[v][0]) / law[v][1] if law[v][1] else 0),
                    "knn_baseline": lambda: (mu + b_user[user] + b_song[song], 1, lambda v, r: r - mu - b_user[v] - b_song[song]),
                }[kind]()
                value = base
                if near:
                    value += scale * sum(w * away(v, r) for w, v, r in near) / sum(w for w, _, _ in near)
            errors.append((rating - min(max(value, 0), 9)) ** 2)
        out[fold] = (sqrt(np.mean(errors)), len(errors))
    return out


@pytest.fixture(scope="module")
def ratings(sf0001):
    return list(sql_rows(sf0001, evaluation.CV_FOLDS_SQL)[["user_id", "song_id", "rating", "fold"]].itertuples(index=False, name=None))


@pytest.mark.parametrize("kind", ["slope_one", "knn_basic", "knn_means", "knn_zscore", "knn_baseline"])
def test_matches_loops(spark, sf0001, ratings, kind):
    got = {r["fold"]: (r["rmse"], r["n_test"]) for r in getattr(evaluation, f"cv_{kind}")(spark, sf0001).collect()}
    expected = brute_rmse(ratings, kind)
    assert got.keys() == expected.keys()
    for fold, (rmse, n) in expected.items():
        assert got[fold] == (pytest.approx(rmse, rel=1e-9), n)
