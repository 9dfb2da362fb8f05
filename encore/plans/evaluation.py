"""Splits of the pruned plays and cross-validated rating predictors.

The ratings are the pruned plays (popular songs, their most active
listeners).  Parts and folds come from a hash of each pair, so every job here
gives the same answer on any cluster layout.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.ranking import top_n
from encore.operators.closed_form import (
    FoldRatings,
    fold_ratings_with_positions,
    nearest_raters,
    predict_from_centred,
    predict_from_raters,
    predict_from_residuals,
    predict_slope_one,
)
from encore.operators.datasets import DEFAULT_N_SONGS, DEFAULT_N_USERS, load_stored_plays, prune_plays
from encore.operators.fitted import predict_coclustered, predict_factorised, predict_nonnegative, predict_with_history
from encore.operators.predictors import fit_baselines, fold_rmse, score_baselines, score_normal
from encore.operators.splits import CV_FOLDS, assign_folds, assign_parts, common_keys, per_model_train
from encore.plans.sql_common import CLEAN_TABLES, PRUNED_TABLES, RATED_TABLES


def pruned(spark: SparkSession, data_dir: str, n_songs: int = DEFAULT_N_SONGS, n_users: int = DEFAULT_N_USERS) -> DataFrame:
    return prune_plays(load_stored_plays(spark, data_dir), n_songs, n_users)


def play_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pruned play with its part: train (~72%), validation (~8%) or test (~20%)."""
    return assign_parts(pruned(spark, data_dir))


def split_common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, songs, cells and stored rows each held-out part shares with train."""
    return common_keys(assign_parts(pruned(spark, data_dir)))


def fold_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with their fold: plays without an id or count are dropped before the popularity cuts."""
    plays = load_stored_plays(spark, data_dir).dropna(subset=["user_id", "song_id", "play_count"])
    return assign_folds(prune_plays(plays))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating of the pruned plays with its cross-validation fold 0, 1 or 2."""
    return fold_ratings(spark, data_dir)


def cv_baseline_only(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Three-fold RMSE of the user-and-song bias predictor."""
    ratings = fold_ratings(spark, data_dir).checkpoint(eager=True)
    mu, b_user, b_song = fit_baselines(per_model_train(ratings), rounds=rounds)
    return fold_rmse(score_baselines(ratings, mu, b_user, b_song))


def cv_normal_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of random draws from a normal law fitted to the training ratings."""
    ratings = fold_ratings(spark, data_dir)
    return fold_rmse(score_normal(ratings, per_model_train(ratings)))


def cv_slope_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of slope one: the listener's mean moved by average song-to-song differences."""
    return fold_rmse(predict_slope_one(fold_ratings_with_positions(fold_ratings(spark, data_dir))))


def cv_knn_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of the weighted mean rating of the 40 most similar listeners."""
    data = fold_ratings_with_positions(fold_ratings(spark, data_dir))
    return fold_rmse(predict_from_raters(data, nearest_raters(data)))


def cv_knn_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of neighbour prediction on ratings centred by each listener's mean."""
    data = fold_ratings_with_positions(fold_ratings(spark, data_dir))
    return fold_rmse(predict_from_centred(data, nearest_raters(data)))


def cv_knn_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of neighbour prediction on ratings standardised per listener."""
    data = fold_ratings_with_positions(fold_ratings(spark, data_dir))
    return fold_rmse(predict_from_centred(data, nearest_raters(data), standardised=True))


def cv_knn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of neighbour prediction on residuals from listener and song biases."""
    data = fold_ratings_with_positions(fold_ratings(spark, data_dir))
    return fold_rmse(predict_from_residuals(data, nearest_raters(data)))


def cv_matrix_factorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of biases plus 100 factors."""
    return fold_rmse(predict_factorised(fold_ratings_with_positions(fold_ratings(spark, data_dir))))


def cv_factorisation_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of biases plus 20 factors that also draw on which songs a listener rated."""
    return fold_rmse(predict_with_history(fold_ratings_with_positions(fold_ratings(spark, data_dir))))


def cv_nonnegative_factorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of 15 factors without negative entries."""
    return fold_rmse(predict_nonnegative(fold_ratings_with_positions(fold_ratings(spark, data_dir))))


def cv_coclustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold RMSE of three listener clusters by three song clusters."""
    return fold_rmse(predict_coclustered(fold_ratings_with_positions(fold_ratings(spark, data_dir))))


def _closed_form(ratings: DataFrame, data: FoldRatings, near: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Predictions of every exactly defined predictor; ``near`` holds the neighbours that four of them share."""
    return {
        "baseline_only": lambda: score_baselines(ratings, *fit_baselines(data.train)),
        "slope_one": lambda: predict_slope_one(data),
        "knn_basic": lambda: predict_from_raters(data, near),
        "knn_means": lambda: predict_from_centred(data, near),
        "knn_zscore": lambda: predict_from_centred(data, near, standardised=True),
        "knn_baseline": lambda: predict_from_residuals(data, near),
    }


def _timed_rmse(predict: Callable[[], DataFrame], fitted_before: float = 0.0) -> DataFrame:
    """Fold RMSE of one predictor with its seconds per fold, run on its own.

    A predictor's fitting jobs run while it builds its predictions, the rest when
    these are computed.  ``fitted_before`` are seconds already spent on its fit.
    """
    start = perf_counter()
    predictions = predict()
    fitted = perf_counter()
    per_fold = fold_rmse(predictions).checkpoint(eager=True)
    seconds = {"fit_seconds": fitted - start + fitted_before, "test_seconds": perf_counter() - fitted}
    return per_fold.withColumns({name: F.lit(value / CV_FOLDS) for name, value in seconds.items()})


def _ranked_by_rmse(results: dict[str, DataFrame], *times: str) -> DataFrame:
    """(position, algorithm, test_rmse, times): means over the folds, best first."""
    named = [per_fold.select(F.lit(name).alias("algorithm"), "rmse", *times) for name, per_fold in results.items()]
    means = [F.avg("rmse").alias("test_rmse"), *[F.avg(t).alias(t) for t in times]]
    rows = reduce(DataFrame.unionByName, named).groupBy("algorithm").agg(*means)
    ranked = top_n(rows, len(results), [F.asc("test_rmse"), F.asc("algorithm")], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "algorithm", "test_rmse", *times)


def cv_exact_predictor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold RMSE of the predictors whose result is exactly defined, best first."""
    ratings = fold_ratings(spark, data_dir).checkpoint(eager=True)
    data = fold_ratings_with_positions(ratings)
    predictors = _closed_form(ratings, data, nearest_raters(data))
    return _ranked_by_rmse({name: fold_rmse(predict()) for name, predict in predictors.items()})


def rating_predictor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold test RMSE of all eleven rating predictors, best first, with their seconds per fold.

    ``fit_seconds`` of the neighbour predictors include the search that they
    share.  The normal law and slope one learn and predict in one job, which
    counts as ``test_seconds``.
    """
    ratings = fold_ratings(spark, data_dir).checkpoint(eager=True)
    data = fold_ratings_with_positions(ratings)
    start = perf_counter()
    near = nearest_raters(data)
    search = perf_counter() - start
    predictors = _closed_form(ratings, data, near) | {
        "normal_predictor": lambda: score_normal(ratings, per_model_train(ratings)),
        "matrix_factorisation": lambda: predict_factorised(data),
        "factorisation_implicit": lambda: predict_with_history(data),
        "nonnegative_factorisation": lambda: predict_nonnegative(data),
        "coclustering": lambda: predict_coclustered(data),
    }
    timed = {name: _timed_rmse(predict, search if name.startswith("knn_") else 0.0) for name, predict in predictors.items()}
    return _ranked_by_rmse(timed, "fit_seconds", "test_seconds")


# ---------------------------------------------------------------- reference SQL

_PARTS = f"""
parts as (
  select user_id, song_id, play_count,
         case when x < 0.2 then 'test' when x < 0.28 then 'validation' else 'train' end as part
  from (select *, cast(('0x' || substr(md5('42|' || user_id || '|' || song_id), 1, 4)) as integer) / 65536.0 as x
        from pruned) t)"""

PLAY_SPLIT_SQL = f"with {CLEAN_TABLES}, {PRUNED_TABLES}, {_PARTS} select * from parts"

SPLIT_COMMON_KEYS_SQL = f"""
with {CLEAN_TABLES}, {PRUNED_TABLES}, {_PARTS},
tu as (select distinct user_id from parts where part = 'train'),
ts as (select distinct song_id from parts where part = 'train'),
u as (select part, count(distinct user_id) as users from parts where user_id in (select user_id from tu) group by part),
s as (select part, count(distinct song_id) as songs from parts where song_id in (select song_id from ts) group by part),
st as (select part, count(*) as stored from parts
       where user_id in (select user_id from tu) and song_id in (select song_id from ts) group by part)
select part, users, songs, users * songs as cells, stored from u join s using (part) join st using (part)"""

_RATINGS = """
ratings as (
  select user_id, song_id, play_count as rating,
         cast(floor(3 * cast(('0x' || substr(md5('cv|' || user_id || '|' || song_id), 1, 4)) as integer) / 65536.0)
              as integer) as fold
  from pruned)"""

CV_FOLDS_SQL = f"with {CLEAN_TABLES}, {RATED_TABLES}, {_RATINGS} select * from ratings"


def baseline_sql(rounds: int = 10) -> str:
    """The bias predictor's fold RMSE, one pair of CTEs per alternating round."""
    steps = []
    prev_user = None
    for k in range(1, rounds + 1):
        if prev_user is None:
            song = f"bi{k} as (select model, song_id, sum(rating - mu) / (10 + count(*)) as b from train group by model, song_id)"
        else:
            song = (
                f"bi{k} as (select t.model, t.song_id, sum(t.rating - t.mu - coalesce(u.b, 0)) / (10 + count(*)) as b "
                f"from train t left join {prev_user} u using (model, user_id) group by t.model, t.song_id)"
            )
        user = (
            f"bu{k} as (select t.model, t.user_id, sum(t.rating - t.mu - s.b) / (15 + count(*)) as b "
            f"from train t join bi{k} s using (model, song_id) group by t.model, t.user_id)"
        )
        steps += [song, user]
        prev_user = f"bu{k}"
    return f"""
with {CLEAN_TABLES}, {RATED_TABLES}, {_RATINGS},
mus as (select m.model, avg(r.rating) as mu from ratings r, (values (0), (1), (2)) m(model)
        where r.fold <> m.model group by m.model),
train as (select r.user_id, r.song_id, r.rating, m.model, mus.mu
          from ratings r, (values (0), (1), (2)) m(model), mus
          where r.fold <> m.model and mus.model = m.model),
{", ".join(steps)},
scored as (
  select r.fold, r.rating,
         least(greatest(mus.mu + coalesce(u.b, 0) + coalesce(s.b, 0), 0), 9) as pred
  from ratings r join mus on mus.model = r.fold
  left join bu{rounds} u on u.model = r.fold and u.user_id = r.user_id
  left join bi{rounds} s on s.model = r.fold and s.song_id = r.song_id)
select fold, sqrt(avg((rating - pred) * (rating - pred))) as rmse, count(*) as n_test from scored group by fold"""


CV_BASELINE_ONLY_SQL = baseline_sql()


CV_NORMAL_PREDICTOR_SQL = f"""
with {CLEAN_TABLES}, {RATED_TABLES}, {_RATINGS},
law as (select m.model, avg(r.rating) as mu, stddev_pop(r.rating) as sigma
        from ratings r, (values (0), (1), (2)) m(model) where r.fold <> m.model group by m.model),
draws as (
  select r.fold, r.rating, l.mu, l.sigma,
         (cast(('0x' || substr(md5('normal1|' || r.user_id || '|' || r.song_id), 1, 8)) as bigint) + 0.5)
           / 4294967296.0 as u1,
         cast(('0x' || substr(md5('normal2|' || r.user_id || '|' || r.song_id), 1, 8)) as bigint) / 4294967296.0 as u2
  from ratings r join law l on l.model = r.fold),
scored as (select fold, rating,
                  least(greatest(mu + sigma * sqrt(-2 * ln(u1)) * cos(2 * pi() * u2), 0), 9) as pred from draws)
select fold, sqrt(avg((rating - pred) * (rating - pred))) as rmse, count(*) as n_test from scored group by fold"""
