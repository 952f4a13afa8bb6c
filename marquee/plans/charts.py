"""Monthly charts: the best movies as they stood at the end of every month."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import SECONDS_PER_DAY
from marquee.operators.ranking import chart_order, top_k_per_group
from marquee.storage import saved

#: One movie in so many is charted first, to tell which averages have no chance.
MOVIES_PER_SCOUT = 64


def _second(day: date) -> int:
    return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())


def monthly_charts(
    movies: DataFrame, ratings: DataFrame, first: date, end: date, min_rating: float = 3.0, min_count: int = 10, places: int = 10
) -> DataFrame:
    """The chart of each month from ``first`` until before ``end``, both first days of a month.

    A chart covers all clean ratings before the month's end, however old.
    Ratings are summed per movie and month, and running totals go over those
    sums.  A movie's standing holds until its next month with ratings; it is
    copied to the months between inside the tasks.  A few of the movies are
    charted first: what is below the last place of their chart cannot reach that
    of all movies, so only the best standings of each month are ever sorted.
    """
    months = (end.year - first.year) * 12 + end.month - first.month
    day = F.date_from_unix_date((F.greatest("ts", F.lit(_second(first))) / F.lit(SECONDS_PER_DAY)).cast("int"))
    month = (F.year(day) - F.lit(first.year)) * 12 + F.month(day) - F.lit(first.month)
    by_month = Window.partitionBy("movie_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))

    def standings(ratings: DataFrame) -> DataFrame:
        monthly = (
            ratings.where((F.col("rating") >= F.lit(min_rating)) & (F.col("ts") < F.lit(_second(end))))
            .groupBy("movie_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
        )
        standing = monthly.select(
            "movie_id",
            F.sum("n").over(so_far).alias("count"),
            (F.sum("s").over(so_far) / F.sum("n").over(so_far)).alias("average"),
            F.sequence("month", F.lead("month", 1, months).over(by_month) - 1).alias("months"),
        ).where(F.col("count") >= F.lit(min_count))
        return standing.join(titles, "movie_id").select(F.explode("months").alias("_month"), "movie_id", "title", "count", "average")

    scouts = standings(ratings.where(F.pmod(F.xxhash64("movie_id"), F.lit(MOVIES_PER_SCOUT)) == 0))
    last = top_k_per_group(scouts, ["_month"], chart_order(), places).where(F.col("rank") == places)
    # One row a month.  Averages that agree to 9 decimals are ties, so a little less may do.
    floors = F.broadcast(saved(last.select("_month", (F.col("average") - F.lit(1e-8)).alias("floor"))))
    each = standings(ratings).join(floors, "_month", "left").where("floor is null or average >= floor").drop("floor")
    return top_k_per_group(each, ["_month"], chart_order(), places).select(
        F.add_months(F.lit(first), F.col("_month")).alias("month"), "rank", "movie_id", "title", "count", "average"
    )


def chart_runs(charts: DataFrame) -> DataFrame:
    """One row per movie and unbroken run of months in the charts, with its best place."""
    number = F.year("month") * 12 + F.month("month")
    run = number - F.row_number().over(Window.partitionBy("movie_id").orderBy("month"))
    return (
        charts.withColumn("run", run)
        .groupBy("movie_id", "run")
        .agg(
            F.min("title").alias("title"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
            F.min("rank").alias("best_rank"),
        )
        .drop("run")
    )
