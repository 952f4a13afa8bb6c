"""The flagship ranking and its variants, as single lazy plans.

``top_movies`` answers: which catalogue movies have the best mean rating among
ratings at or above ``min_rating``, counting only movies with at least
``min_count`` such ratings?  The threshold applies before the aggregation, so
``count`` and ``average`` describe only the ratings that pass it.

The plan is ``scan -> filter -> partial aggregate -> shuffle -> final aggregate
-> HAVING -> join catalogue -> TakeOrderedAndProject``: one shuffle of the
pre-aggregated ratings, and one join whose strategy Spark picks from measured
sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import rank_order, top_k_per_group, top_n, with_rank
from marquee.operators.transforms import (
    filter_min_count,
    filter_min_rating,
    join_movie_stats,
    movie_stats,
)

DEFAULT_MIN_RATING = 3.0
DEFAULT_MIN_COUNT = 10
DEFAULT_TOP_N = 10


def ranked_candidates(
    movies: DataFrame,
    ratings: DataFrame,
    min_rating: float = DEFAULT_MIN_RATING,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Rows the flagship ranks before its limit: movie_id, title, count, average.

    ``movies`` and ``ratings`` are clean frames.
    """
    stats = filter_min_count(movie_stats(filter_min_rating(ratings, min_rating)), min_count)
    return join_movie_stats(stats, movies)


def top_movies(
    movies: DataFrame,
    ratings: DataFrame,
    min_rating: float = DEFAULT_MIN_RATING,
    min_count: int = DEFAULT_MIN_COUNT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The flagship top-N: title, count, average in rank order."""
    best = top_n(ranked_candidates(movies, ratings, min_rating, min_count), n)
    return best.select("title", "count", "average")


def ranked_movies(
    movies: DataFrame,
    ratings: DataFrame,
    min_rating: float = DEFAULT_MIN_RATING,
    min_count: int = DEFAULT_MIN_COUNT,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The flagship top-N with each row's 1-based position as ``rank``."""
    best = top_n(ranked_candidates(movies, ratings, min_rating, min_count), n)
    return with_rank(best, rank_order(), "rank").select("rank", "title", "count", "average")


def top_n_movies(
    movies: DataFrame, ratings: DataFrame, n: int = 10, min_count: int = 50
) -> DataFrame:
    """Best-rated movies over all their valid ratings (no rating threshold)."""
    stats = filter_min_count(movie_stats(ratings), min_count)
    return top_n(join_movie_stats(stats, movies), n).select("title", "count", "average")


def top_movies_in_period(
    movies: DataFrame,
    ratings: DataFrame,
    from_ts: int,
    to_ts: int,
    min_rating: float = DEFAULT_MIN_RATING,
    min_count: int = 5,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The flagship over ratings with ``from_ts <= ts < to_ts`` only.

    The time bounds are plain predicates and reach the scan (and prune row
    groups by their ts statistics).
    """
    in_period = ratings.where(
        (F.col("ts") >= F.lit(int(from_ts))) & (F.col("ts") < F.lit(int(to_ts)))
    )
    return top_movies(movies, in_period, min_rating, min_count, n)


def most_rated_movies(movies: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """Catalogue movies with the most valid ratings (count desc, title, id)."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    joined = counts.join(movies.select("movie_id", "title"), "movie_id")
    order = (F.col("count").desc(), F.col("title").asc(), F.col("movie_id").asc())
    return top_n(joined, n, order).select("movie_id", "title", "count")


def top_movies_per_genre(
    movies: DataFrame,
    ratings: DataFrame,
    genre_sets: DataFrame,
    min_rating: float = DEFAULT_MIN_RATING,
    min_count: int = DEFAULT_MIN_COUNT,
    n: int = 5,
) -> DataFrame:
    """The flagship ranking within each genre, ranks 1..n per genre.

    ``genre_sets`` has one row per (movie_id, genre).  The per-genre top-k is
    a row_number window whose constant bound lets Spark cut each task's rows
    to ``n`` per genre before the shuffle, so a genre carried by a third of
    the catalogue still reaches the final task as a handful of rows.
    """
    candidates = ranked_candidates(movies, ratings, min_rating, min_count)
    per_genre = candidates.join(genre_sets, "movie_id")
    ranked = top_k_per_group(per_genre, ["genre"], rank_order(), n, "rank")
    return ranked.select("genre", "rank", "movie_id", "title", "count", "average")
