"""The nightly refresh: new deliveries in, catalogue, statistics and ranking out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import global_positions, rank_order, top_n, with_rank
from marquee.operators.transforms import filter_min_count, filter_min_rating, join_movie_stats
from marquee.plans.incremental import CATALOGUE, file_ledger, merge_catalogue, take_in_ratings
from marquee.sources.sinks import write_csv, write_jsonl
from marquee.versions import Tables

#: Ratings of all files but the last one, and those of the last one.
STATS = "movie_id bigint, count bigint, rating_sum double, last_count bigint, last_sum double"
RANKING = "rank int, previous_rank bigint, movie_id bigint, title string, count bigint, average double"


def _merged_stats(stats: DataFrame, new: DataFrame, before: str | None, min_rating: float) -> DataFrame:
    """``stats`` with new ratings added; ``before`` is the last file so far.

    When a later file arrives, what stood for the last file joins the rest.
    """
    last = max(filter(None, (before, new.agg(F.max("file")).first()[0])), default=None)
    if last != before:
        stats = stats.select(
            "movie_id",
            (F.col("count") + F.col("last_count")).alias("count"),
            (F.col("rating_sum") + F.col("last_sum")).alias("rating_sum"),
            F.lit(0).cast("long").alias("last_count"),
            F.lit(0.0).alias("last_sum"),
        )
    is_last, rating = F.col("file") == F.lit(last), F.col("rating")
    fresh = filter_min_rating(new, min_rating).select(
        "movie_id",
        (~is_last).cast("long").alias("count"),
        F.when(~is_last, rating).otherwise(0.0).alias("rating_sum"),
        is_last.cast("long").alias("last_count"),
        F.when(is_last, rating).otherwise(0.0).alias("last_sum"),
    )
    sums = [F.sum(name).alias(name) for name in stats.columns if name != "movie_id"]
    return stats.unionByName(fresh).groupBy("movie_id").agg(*sums)


def _ranking(stats: DataFrame, catalogue: DataFrame, min_count: int, n: int) -> DataFrame:
    """The best ``n`` movies, each with its place before the last file."""

    def candidates(count, total) -> DataFrame:
        averages = stats.select("movie_id", count.alias("count"), (total / F.nullif(count, F.lit(0))).alias("average"))
        return join_movie_stats(filter_min_count(averages, min_count), catalogue)

    now = candidates(F.col("count") + F.col("last_count"), F.col("rating_sum") + F.col("last_sum"))
    before = global_positions(candidates(F.col("count"), F.col("rating_sum")), rank_order(), "previous_rank")
    best = with_rank(top_n(now, n))
    return best.join(before.select("movie_id", "previous_rank"), "movie_id", "left").select(
        "rank", "previous_rank", "movie_id", "title", "count", "average"
    )


def refresh_ranking(
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    store: str,
    min_rating: float = 3.0,
    min_count: int = 10,
    n: int = 10,
) -> DataFrame:
    """Take in new files and bring the tables under ``store`` up to date.

    Catalogue, statistics per movie, quarantined lines and files, ledger and
    ranking change in one commit, so they always belong together, and a file
    counts once wherever an earlier run stopped.  The ranking is then written
    to ``top_movies.csv`` and ``top_movies.json``; a run that finds no new
    files writes the same again, in case the run before stopped there.  One
    ``store`` serves one ``min_rating``.

    Returns the ranking.  ``previous_rank`` is a movie's place without the
    ratings of the last file, by name, that gave any.
    """
    spark = movie_lines.sparkSession
    tables = Tables(spark, store)
    before = file_ledger(tables, "ratings").where("lines_kept > 0").agg(F.max("file")).first()[0]
    with tables.change() as change:
        catalogue = merge_catalogue(tables, change, movie_lines)
        new = take_in_ratings(tables, change, rating_lines)
        stats = tables.current("stats", STATS)
        if new is not None:
            stats = change.replace("stats", _merged_stats(stats, new, before, min_rating))
        if change.written:
            listed = tables.current("catalogue", CATALOGUE) if catalogue is None else catalogue
            change.replace("ranking", _ranking(stats, listed, min_count, n).coalesce(1))
    ranking = current_ranking(spark, store)
    columns = [name for name in ranking.columns if name != "previous_rank"]
    write_csv(ranking, f"{store}/top_movies.csv", columns=columns)
    write_jsonl(ranking, f"{store}/top_movies.json", columns=columns)
    return ranking


def current_ranking(spark: SparkSession, store: str) -> DataFrame:
    """The ranking as last refreshed."""
    return Tables(spark, store).current("ranking", RANKING)
