"""Filters, projections, per-movie statistics and joins of the flagship query."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_min_rating(ratings: DataFrame, min_rating: float = 3.0) -> DataFrame:
    """Whole rating rows with ``rating >= min_rating``; NaN never passes.

    A plain column predicate, so the bound reaches the Parquet scan.
    """
    rating = F.col("rating")
    return ratings.where((rating >= F.lit(float(min_rating))) & ~F.isnan(rating))


def normalize_ratings(ratings: DataFrame, max_rating: float = 5.0) -> DataFrame:
    """``(movie_id, rating / max_rating)`` per row, without clamping.

    A zero (or NaN) maximum is refused before any row is produced.
    """
    if max_rating == 0 or math.isnan(max_rating):
        raise ValueError(f"max_rating must be non-zero, got: {max_rating!r}")
    return ratings.select(
        "movie_id", (F.col("rating") / F.lit(float(max_rating))).alias("normalized")
    )


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Count and unrounded mean rating per movie id.

    A hash aggregate with a partial (map-side) step: each task folds its rows
    per movie before the shuffle, so a movie holding a large share of all
    ratings sends one row per task, not one per rating.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("count"), F.avg("rating").alias("average")
    )


def filter_min_count(stats: DataFrame, min_count: int = 10) -> DataFrame:
    """Statistics rows with ``count >= min_count`` (the HAVING step)."""
    return stats.where(F.col("count") >= F.lit(int(min_count)))


def join_movie_stats(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of statistics with catalogue rows on movie id.

    An id listed k times in the catalogue yields k rows, each with its own
    title.  No join hint: Spark (and AQE at run time) picks a broadcast only
    when the measured side is small, and a sort-merge join otherwise.
    """
    return stats.join(movies.select("movie_id", "title"), "movie_id", "inner").select(
        "movie_id", "title", "count", "average"
    )


def join_ratings_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating row with the title and genres of every matching catalogue row."""
    return ratings.join(
        movies.select("movie_id", "title", "genres"), "movie_id", "inner"
    ).select("user_id", "movie_id", "rating", "ts", "title", "genres")
