"""Rating prediction from users' and movies' rating tendencies (regularized bias model).

prediction = mu + b_movie + b_user, clipped to 0.5..5.0, where mu is the mean
training rating, b_movie = sum(r - mu) / (n_movie + lambda) and
b_user = sum(r - mu - b_movie) / (n_user + lambda). Both are grouped
aggregates over the training ratings (partial aggregation, so hot movies and
users cost nothing extra), and scoring is a join of the held-out rows with
two per-key tables. The baseline it must beat predicts each movie's mean
training rating.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.sinks import files

REGULARIZATION = 10.0


@dataclass
class BiasModel:
    mu: float
    movie_bias: DataFrame
    user_bias: DataFrame

    def save(self, path: str) -> None:
        """Store the per-movie and per-user tables and the global mean under ``path``."""
        self.movie_bias.write.mode("errorifexists").parquet(f"{path}/movie_bias")
        self.user_bias.write.mode("errorifexists").parquet(f"{path}/user_bias")
        files.write_text(f"{path}/global_mean.json", json.dumps({"mu": self.mu}))

    @classmethod
    def load(cls, spark, path: str) -> "BiasModel":
        mu = json.loads(files.read_text(f"{path}/global_mean.json"))["mu"]
        return cls(mu, spark.read.parquet(f"{path}/movie_bias"), spark.read.parquet(f"{path}/user_bias"))


def fit(train: DataFrame, reg: float = REGULARIZATION) -> BiasModel:
    """Fit the bias model on ``user_id, movie_id, rating`` rows."""
    y = F.col("rating").cast("double")
    mu = train.agg(F.avg(y)).first()[0] or 0.0
    centered = train.withColumn("_r", y - F.lit(mu))
    movie_bias = centered.groupBy("movie_id").agg(
        (F.sum("_r") / (F.count(F.lit(1)) + F.lit(reg))).alias("b_movie"),
        F.avg(y).alias("movie_mean"),
    )
    user_bias = (
        centered.join(movie_bias.select("movie_id", "b_movie"), "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("_r") - F.col("b_movie")) / (F.count(F.lit(1)) + F.lit(reg))).alias("b_user"))
    )
    return BiasModel(mu, movie_bias, user_bias)


def predict(model: BiasModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``prediction`` and ``baseline`` (the movie's mean training rating).

    Only rows whose user and movie both occur in training are scored.
    """
    raw = F.lit(model.mu) + F.col("b_movie") + F.col("b_user")
    return (
        rows.join(model.movie_bias, "movie_id")
        .join(model.user_bias, "user_id")
        .withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(0.5), raw)))
        .withColumn("baseline", F.col("movie_mean"))
    )


def rmse(scored: DataFrame) -> DataFrame:
    """One row: ``rmse`` of the predictions and ``baseline_rmse`` of the movie means."""
    y = F.col("rating").cast("double")
    return scored.agg(
        F.sqrt(F.avg((F.col("prediction") - y) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("baseline") - y) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("rows"),
    )
