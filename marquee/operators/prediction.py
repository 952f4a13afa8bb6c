"""Rating prediction: a held-out split, a per-movie-mean baseline and a bias model.

Everything is a join or an aggregation keyed by user or movie; no step
gathers a user's or a movie's ratings in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.storage import checkpoint

MIN_PREDICTION = 0.5
MAX_PREDICTION = 5.0


def is_test_row() -> Column:
    """Held-out rows: user_id * 31 + movie_id is a multiple of 10.

    Computed on residues mod 10 (pmod(user_id, 10) * 31 + pmod(movie_id, 10)),
    which is congruent to the full sum, so large or negative ids neither
    overflow nor leave 64-bit integer arithmetic.  Repeats of a
    (user, movie) pair always fall on the same side.
    """
    ten = F.lit(10)
    key = F.pmod(F.col("user_id"), ten) * F.lit(31) + F.pmod(F.col("movie_id"), ten)
    return F.pmod(key, ten) == F.lit(0)


def split(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the clean ratings."""
    return ratings.where(~is_test_row()), ratings.where(is_test_row())


def _scalar(df: DataFrame, name: str) -> float | None:
    return df.agg(F.avg(name).alias("v")).first()["v"]


def errors(scored: DataFrame) -> DataFrame:
    """RMSE and MAE of ``prediction`` against ``rating``."""
    err = F.col("prediction") - F.col("rating")
    return scored.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")
    )


def mean_baseline(ratings: DataFrame) -> DataFrame:
    """Score test rows by their movie's mean training rating.

    Movies without training rows fall back to the global training mean.
    One row: test_rows, covered_rows, rmse, mae.
    """
    train, test = split(ratings)
    mu = _scalar(train, "rating")
    # Stored, so that the join is free to split the ratings of a hot movie.
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("_movie_mean")).transform(checkpoint)
    scored = test.join(means, "movie_id", "left").withColumn(
        "prediction", F.coalesce(F.col("_movie_mean"), F.lit(mu))
    )
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count("_movie_mean").alias("covered_rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("mae"),
    )


def fit_biases(
    train: DataFrame, reg_movie: float = 10.0, reg_user: float = 5.0, rounds: int = 2
) -> tuple[float, DataFrame, DataFrame]:
    """Fit rating ~ mu + b_user + b_movie with damped means, alternating.

    Each round is two keyed aggregations over the training rows; the bias
    tables have one row per movie or user.  Returns (mu, movie biases,
    user biases).
    """
    mu = _scalar(train, "rating")
    movie_b = user_b = None
    for _ in range(rounds):
        # User biases start at zero, so the first round needs no join.
        if user_b is None:
            with_u = train.withColumn("b_u", F.lit(0.0))
        else:
            with_u = train.join(user_b, "user_id", "left")
        movie_b = with_u.groupBy("movie_id").agg(
            (
                F.sum(F.col("rating") - F.lit(mu) - F.coalesce("b_u", F.lit(0.0)))
                / (F.count(F.lit(1)) + F.lit(reg_movie))
            ).alias("b_i")
        ).transform(checkpoint)
        with_i = train.join(movie_b, "movie_id", "left")
        user_b = with_i.groupBy("user_id").agg(
            (
                F.sum(F.col("rating") - F.lit(mu) - F.coalesce("b_i", F.lit(0.0)))
                / (F.count(F.lit(1)) + F.lit(reg_user))
            ).alias("b_u")
        ).transform(checkpoint)
    return mu, movie_b, user_b


def predict_with_biases(
    rows: DataFrame, mu: float, movie_b: DataFrame, user_b: DataFrame
) -> DataFrame:
    """Add ``prediction`` = mu + b_user + b_movie, clipped to the star range."""
    raw = (
        F.lit(mu)
        + F.coalesce(F.col("b_u"), F.lit(0.0))
        + F.coalesce(F.col("b_i"), F.lit(0.0))
    )
    clipped = F.least(F.greatest(raw, F.lit(MIN_PREDICTION)), F.lit(MAX_PREDICTION))
    return (
        rows.join(movie_b, "movie_id", "left")
        .join(user_b, "user_id", "left")
        .withColumn("prediction", clipped)
        .drop("b_u", "b_i")
    )


def predict_held_out(ratings: DataFrame) -> DataFrame:
    """Predictions for every test row from a bias model fitted on training rows."""
    train, test = split(ratings)
    mu, movie_b, user_b = fit_biases(train)
    return predict_with_biases(test, mu, movie_b, user_b).select(
        "user_id", "movie_id", "rating", "ts", "prediction"
    )
