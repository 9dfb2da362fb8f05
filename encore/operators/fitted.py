"""Rating predictors fitted in rounds: factor models and co-clustering.

All fold models are fitted together.  Their listeners and songs are numbered
apart, so one factorisation of the joint table is the same as one per fold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import bounded_broadcast
from encore.operators.closed_form import CELL, FoldRatings, predicted, with_means
from encore.operators.predictors import clip_rating, fit_baselines, with_biases
from encore.operators.splits import CV_FOLDS

USERS_PER_TASK = 500
CLUSTERS = 3


def _factor_products(train: DataFrame, asked: DataFrame, target: str, **how) -> DataFrame:
    """``asked`` with ``product``: the factors' dot product, null for an unknown listener or song."""
    numbers = {name: (F.col(name) * CV_FOLDS + F.col("model")).cast("int") for name in ("u", "s")}
    als = ALS(userCol="_u", itemCol="_s", ratingCol=target, seed=42, **how)
    own = {f"_{name}": number for name, number in numbers.items()}
    fitted = als.fit(train.select(*[n.alias(k) for k, n in own.items()], F.col(target).cast("float").alias(target)))
    scored = fitted.transform(asked.withColumns(own))
    return scored.withColumn("product", F.nanvl(F.col("prediction").cast("double"), F.lit(None))).drop("_u", "_s", "prediction")


def predict_factorised(data: FoldRatings, factors: int = 100, penalty: float = 1.0) -> DataFrame:
    """Mean, biases and a product of factors fitted to what the biases leave; missing terms count 0."""
    biases = fit_baselines(data.train)
    train = with_biases(data.train, *biases).withColumn("rest", F.col("rating") - F.col("base"))
    scored = _factor_products(train, with_biases(data.asked, *biases), "rest", rank=factors, regParam=penalty)
    value = F.col("base") + F.coalesce("product", F.lit(0.0))
    return scored.select("fold", "user_id", "song_id", "rating", clip_rating(value).alias("prediction"))


def predict_nonnegative(data: FoldRatings, factors: int = 15, penalty: float = 0.1) -> DataFrame:
    """A product of factors without negative entries."""
    scored = _factor_products(data.train, with_means(data), "rating", rank=factors, regParam=penalty, nonnegative=True)
    return predicted(scored, F.col("product"))


class _Listeners:
    """Factors of the listeners in one task, given those of the songs.

    A listener's vector is the sum of two parts: the ``implied`` factors of the
    songs in their history, divided by the root of their number, and factors of
    their own, the ridge solution for the ratings.
    """

    def __init__(self, rows: pd.DataFrame, songs: np.ndarray, implied: np.ndarray, penalty: float):
        rows = rows.sort_values("u", kind="stable")
        self.song, rest = rows["s"].to_numpy(), rows["rest"].to_numpy()
        self.ids, starts, self.count = np.unique(rows["u"].to_numpy(), return_index=True, return_counts=True)
        self.vectors = np.add.reduceat(implied[self.song], starts) / np.sqrt(self.count)[:, None]
        ridge = penalty * np.eye(songs.shape[1])
        for k, (start, n) in enumerate(zip(starts, self.count, strict=True)):
            own = songs[self.song[start : start + n]]
            left = rest[start : start + n] - own @ self.vectors[k]
            self.vectors[k] += np.linalg.solve(own.T @ own + ridge, own.T @ left)
        self.starts, self.at = starts, np.repeat(np.arange(len(self.ids)), self.count)
        self.error = rest - (songs[self.song] * self.vectors[self.at]).sum(axis=1)

    def song_slopes(self, songs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per rating: descent direction of the song's factors and a bound of the curvature."""
        mine = self.vectors[self.at]
        return self.error[:, None] * mine, (mine * mine).sum(axis=1)

    def implied_slopes(self, songs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for the song's implied factors, which every rating of the listener shares."""
        of_song = songs[self.song]
        slope = np.add.reduceat(self.error[:, None] * of_song, self.starts) / np.sqrt(self.count)[:, None]
        return slope[self.at], np.add.reduceat((of_song * of_song).sum(axis=1), self.starts)[self.at]


def predict_with_history(data: FoldRatings, factors: int = 20, penalty: float = 5.0, rounds: int = 10) -> DataFrame:
    """Biases and factors where a listener's vector also draws on which songs they rated.

    Listeners are dealt out in tasks.  Song factors (folds x songs x factors, and
    the songs are bounded by the popularity cut) go to every task; slopes are
    summed per song by Spark.  Steps are divided by a bound of the curvature, so no
    round raises the penalised error.
    """
    biases = fit_baselines(data.train)
    columns = ["model", "u", "s", (F.col("rating") - F.col("base")).alias("rest")]
    task = F.floor(F.col("u") / USERS_PER_TASK).alias("task")
    train = with_biases(data.train, *biases).select(*columns, task).checkpoint()
    songs = np.random.default_rng(42).normal(0, 0.1, (CV_FOLDS, data.n_songs, factors))
    implied = np.zeros_like(songs)
    names = [f"slope_{k}" for k in range(factors)] + ["curve"]

    def summed_slopes(of_history: bool) -> pd.DataFrame:
        def slopes(rows: pd.DataFrame) -> pd.DataFrame:
            model = rows["model"].iloc[0]
            near = _Listeners(rows, songs[model], implied[model], penalty)
            slope, curve = (near.implied_slopes if of_history else near.song_slopes)(songs[model])
            found = pd.DataFrame(np.column_stack([slope, curve]), columns=names).groupby(near.song).sum()
            return found.rename_axis("s").reset_index().assign(model=model)[["model", "s", *names]]

        schema = "model int, s long, " + ", ".join(f"{name} double" for name in names)
        parts = train.groupBy("model", "task").applyInPandas(slopes, schema)
        return parts.groupBy("model", "s").agg(*[F.sum(name).alias(name) for name in names]).toPandas()

    for step in range(2 * rounds):
        of_history = step % 2 == 1
        found, moved = summed_slopes(of_history), implied if of_history else songs
        at = found["model"].to_numpy(), found["s"].to_numpy()
        slope = found[names[:-1]].to_numpy() - penalty * moved[at]
        moved[at] += slope / (found["curve"].to_numpy()[:, None] + penalty)

    def products(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame(columns=[*CELL, "product"])
        model = rows["model"].iloc[0]
        near = _Listeners(rows, songs[model], implied[model], penalty)
        asked = asked[np.isin(asked["u"], near.ids)]
        mine = near.vectors[np.searchsorted(near.ids, asked["u"])]
        return asked[CELL].assign(product=(mine * songs[model][asked["s"]]).sum(axis=1))

    asked = data.asked.select(*CELL, task).groupBy("model", "task")
    found = train.groupBy("model", "task").cogroup(asked).applyInPandas(products, "model int, u long, s long, product double")
    scored = with_means(data).drop("mu").join(found, CELL, "left")
    return predicted(with_biases(scored, *biases), F.col("base") + F.col("product"))


def _centres(cells: DataFrame) -> np.ndarray:
    """By model and clusters: their common mean rating less the means of the two clusters.

    Clusters that no rating has in common count as the sum of their means less the overall one.
    """
    total, n = np.zeros((2, CV_FOLDS, CLUSTERS, CLUSTERS))
    for row in cells.groupBy("model", "g", "h").agg(F.sum("rating").alias("total"), F.count("*").alias("n")).collect():
        total[row["model"], row["g"], row["h"]], n[row["model"], row["g"], row["h"]] = row["total"], row["n"]
    mu = total.sum(axis=(1, 2), keepdims=True) / np.maximum(n.sum(axis=(1, 2), keepdims=True), 1)
    of_g, of_h = (np.where(n.sum(axis=a, keepdims=True) > 0, total.sum(axis=a, keepdims=True) / np.maximum(n.sum(axis=a, keepdims=True), 1), mu) for a in (2, 1))
    return np.where(n > 0, total / np.maximum(n, 1) - of_g - of_h, -mu)


def predict_coclustered(data: FoldRatings, rounds: int = 20) -> DataFrame:
    """Three clusters of listeners by three of songs, each moved to its least-error cluster in every round.

    A prediction is the listener's mean plus the song's mean plus a centre that
    depends on the two clusters alone.  So the error of every choice follows from
    the count and sum of what the means leave, per listener (or song) and cluster.
    """
    spark = data.train.sparkSession
    label = {"u": "g", "s": "h"}
    size = {"u": CV_FOLDS * data.n_users, "s": CV_FOLDS * data.n_songs}
    means = {a: data.train.groupBy("model", a).agg(F.avg("rating").alias(f"mean_{a}")) for a in label}
    cells = data.train.select(*CELL, "rating").join(means["u"], ["model", "u"]).join(means["s"], ["model", "s"])
    cells = cells.withColumn("rest", F.col("rating") - F.col("mean_u") - F.col("mean_s")).checkpoint()
    clusters = {a: t.select("model", a, F.pmod(F.xxhash64(a), F.lit(CLUSTERS)).cast("int").alias(label[a])).checkpoint() for a, t in means.items()}

    def placed(rows: DataFrame, axes: str = "us", how: str = "inner") -> DataFrame:
        for axis in axes:
            rows = rows.join(bounded_broadcast(clusters[axis], size[axis]), ["model", axis], how)
        return rows

    def table(centres: np.ndarray) -> DataFrame:
        rows = [(*map(int, at), float(c)) for at, c in np.ndenumerate(centres)]
        return F.broadcast(spark.createDataFrame(rows, "model int, g int, h int, centre double"))

    centres = _centres(placed(cells))
    for _ in range(rounds):
        for axis, other in ("us", "su"):
            sums = placed(cells, other).groupBy("model", axis, label[other]).agg(F.sum("rest").alias("total"), F.count("*").alias("n"))
            error = F.sum(F.col("centre") * (F.col("n") * F.col("centre") - 2 * F.col("total")))
            errors = sums.join(table(centres), ["model", label[other]]).groupBy("model", axis, label[axis]).agg(error.alias("error"))
            best = F.min(F.struct("error", label[axis]))[label[axis]]
            clusters[axis] = errors.groupBy("model", axis).agg(best.alias(label[axis])).checkpoint()
        before, centres = centres, _centres(placed(cells))
        if np.array_equal(before, centres):
            break
    scored = placed(with_means(data).join(means["s"], ["model", "s"], "left"), how="left").join(table(centres), ["model", "g", "h"], "left")
    return predicted(scored, F.col("mean_u") + F.col("mean_s") + F.col("centre"))
