"""Stage counts of the flagship, to explain an empty or small result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import validation as v
from marquee.operators.transforms import filter_min_count, join_movie_stats, movie_stats


def stage_counts(
    raw_movies: DataFrame,
    raw_ratings: DataFrame,
    min_rating: float = 3.0,
    min_count: int = 10,
    n: int = 10,
) -> DataFrame:
    """(stage, row_count) for raw, valid, filtered, grouped, qualifying, returned.

    Each table is scanned once for its raw, valid and filtered counts; the
    grouped and qualifying counts come from the aggregated statistics.
    """
    m = raw_movies.agg(
        F.count(F.lit(1)).alias("raw_movies"),
        F.count_if(v.movie_is_valid()).alias("valid_movies"),
    )
    rating = F.col("rating")
    passes = v.rating_is_valid() & (rating >= F.lit(float(min_rating))) & ~F.isnan(rating)
    r = raw_ratings.agg(
        F.count(F.lit(1)).alias("raw_ratings"),
        F.count_if(v.rating_is_valid()).alias("valid_ratings"),
        F.count_if(passes).alias("filtered_ratings"),
    )
    filtered = v.clean_ratings(raw_ratings).where(
        (rating >= F.lit(float(min_rating))) & ~F.isnan(rating)
    )
    stats = movie_stats(filtered)
    grouped = stats.agg(F.count(F.lit(1)).alias("grouped"))
    qualifying = join_movie_stats(
        filter_min_count(stats, min_count), v.clean_movies(raw_movies)
    ).agg(F.count(F.lit(1)).alias("qualifying"))
    qualifying = qualifying.withColumn(
        "returned", F.least(F.col("qualifying"), F.lit(int(n)).cast("bigint"))
    )
    parts = [
        (m, ["raw_movies", "valid_movies"]),
        (r, ["raw_ratings", "valid_ratings", "filtered_ratings"]),
        (grouped, ["grouped"]),
        (qualifying, ["qualifying", "returned"]),
    ]
    out = None
    for one_row, names in parts:
        stacked = ", ".join(f"'{s}', `{s}`" for s in names)
        rows = one_row.selectExpr(f"stack({len(names)}, {stacked}) AS (stage, row_count)")
        out = rows if out is None else out.unionByName(rows)
    return out
