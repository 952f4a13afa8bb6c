"""Films behind catalogue ids: ids that share a title stand for one film."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components


def film_ids(movies: DataFrame) -> DataFrame:
    """``film_id`` of each ``movie_id`` of the clean catalogue: the smallest id of its film.

    Two ids are one film when they share a title other than '', also through
    any number of other ids.  Each title links its ids to the smallest of them,
    so a title that very many ids share gives one link an id, not all pairs.
    """
    titled = movies.where("title != ''").select("movie_id", "title").distinct()
    first = titled.groupBy("title").agg(F.min("movie_id").alias("first"))
    links = titled.join(first, "title").select(F.col("movie_id").alias("a"), F.col("first").alias("b"))
    films = connected_components(links).select(F.col("node").alias("movie_id"), "component")
    return movies.select("movie_id").distinct().join(films, "movie_id", "left").select(
        "movie_id", F.coalesce("component", "movie_id").alias("film_id")
    )


def film_stats(films: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per film: its number of ids, smallest title, and count and mean of its ratings.

    ``films`` comes from ``film_ids``.  Ratings are summed per movie before they
    meet the films.  The title is '' only when the film has no other.
    """
    titles = movies.groupBy("movie_id").agg(F.min(F.nullif("title", F.lit(""))).alias("title"))
    sums = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"), F.sum("rating").alias("rating_sum"))
    return (
        films.join(titles, "movie_id")
        .join(sums, "movie_id", "left")
        .groupBy("film_id")
        .agg(
            F.count(F.lit(1)).alias("movie_ids"),
            F.coalesce(F.min("title"), F.lit("")).alias("title"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("count"),
            (F.sum("rating_sum") / F.sum("count")).alias("average"),
        )
    )
