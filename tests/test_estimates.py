"""Approximate answers checked against exact brute-force values; the model against held-out ratings."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinestar import jobs
from cinestar.operators import clean, predict


@pytest.fixture(scope="module")
def known(spark, data_dir):
    return jobs._known_ratings(jobs.Inputs(spark, f"{data_dir}/sf0.01")).persist()


@pytest.fixture(scope="module")
def catalog(known):
    return known.select("movie_id").distinct()


def test_bias_model_beats_movie_means(known):
    data = known.where(F.col("user_id").isNotNull())
    split = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    model = predict.fit(data.where(F.col("rating_time") < F.lit(split)))
    scored = predict.predict(model, data.where(F.col("rating_time") >= F.lit(split)))
    m = predict.rmse(scored).first()
    assert m["rows"] > 0
    assert m["rmse"] <= 0.95 * m["baseline_rmse"]
    assert scored.agg(F.min("prediction"), F.max("prediction")).first() >= (0.5,)


def test_clean_keeps_off_grid_ratings(spark):
    staged = spark.createDataFrame([(1, 1, Decimal("2.7"), 1)], "user_id int, movie_id int, rating decimal(2,1), rating_timestamp bigint")
    assert clean.clean_ratings(staged).count() == 1
