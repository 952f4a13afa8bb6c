"""Dashboard totals by genre, release year and rating year, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import rated_year
from marquee.operators.ranking import global_positions
from marquee.storage import gathered, saved

#: Four digits in round brackets at the very end of a title.
RELEASE_YEAR = r"\(([0-9]{4})\)\z"


def movie_dimensions(movies: DataFrame) -> DataFrame:
    """Per movie id: its distinct genres over all listings, and its smallest release year."""
    year = F.try_to_number(F.nullif(F.regexp_extract("title", RELEASE_YEAR, 1), F.lit("")), F.lit("9999")).cast("int")
    return movies.groupBy("movie_id").agg(
        F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genres"), F.min(year).alias("release_year")
    )


def numbered_genres(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``listed`` with a number for each genre, and the table of numbers and genres.

    A movie without genres has the number of null.
    """
    each = listed.select("movie_id", "release_year", F.explode_outer("genres").alias("genre"))
    places = global_positions(each.select("genre").distinct(), [F.col("genre")], "number")
    names = saved(places.select("genre", F.col("number").cast("int")))
    numbers = each.join(names, each["genre"].eqNullSafe(names["genre"])).groupBy("movie_id", "release_year")
    return saved(numbers.agg(F.collect_list("number").alias("numbers"))), names


def ratings_cube(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings, distinct users and mean rating for each combination of dimensions.

    ``by_genre``, ``by_release_year`` and ``by_rated_year`` tell which
    dimensions a row is split by; the others are null in it.  A rating of a
    movie with several genres counts once for each genre, and once in rows that
    are not split by genre.

    The ratings are dealt to tasks by user once, with short numbers in place of
    genre names.  There, each user is marked in one row of every group that they
    rated in, so users are counted by adding up marks, no set of users is ever
    held together, and only one row per task and result row is shuffled.
    """
    listed, names = numbered_genres(saved(movie_dimensions(movies)))
    rated = ratings.select("user_id", "movie_id", rated_year("ts").alias("rated_year"), "rating")
    # The few movies of a task are hashed, so that its many ratings need no sorting.
    rated = rated.join(listed.hint("shuffle_hash"), "movie_id")
    rows = gathered(rated.select("user_id", "numbers", "release_year", "rated_year", "rating"), "user_id", ratings.count(), 100_000)

    # A row for each genre, and one without a number that is not split by genre.
    number = F.explode(F.concat("numbers", F.array(F.lit(None).cast("int")))).alias("number")
    per_user = (
        rows.select("user_id", number, "release_year", "rated_year", "rating")
        .groupBy("user_id", "number", "release_year", "rated_year")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )

    def first(*years: str):
        """1 in one row of each user, genre and ``years``, else 0."""
        others = [year for year in ("release_year", "rated_year") if year not in years]
        return (F.row_number().over(Window.partitionBy("user_id", "number", *years).orderBy(*others)) == 1).cast("int")

    marked = per_user.select("*", first("release_year").alias("in_release_year"), first("rated_year").alias("in_rated_year"), first().alias("in_any"))
    marks = [(True, True, F.lit(1)), (True, False, F.col("in_release_year")), (False, True, F.col("in_rated_year")), (False, False, F.col("in_any"))]
    settings = [F.struct(F.lit(a).alias("by_release_year"), F.lit(b).alias("by_rated_year"), mark.alias("user")) for a, b, mark in marks]
    year = lambda name: F.when(F.col(f"by_{name}"), F.col(name)).alias(name)
    years = ["by_release_year", "by_rated_year", "release_year", "rated_year"]
    totals = (
        marked.select("number", "release_year", "rated_year", "n", "s", F.inline(F.array(*settings)))
        .select("number", "by_release_year", "by_rated_year", year("release_year"), year("rated_year"), "n", "s", "user")
        .groupBy("number", *years)
        .agg(F.sum("n").alias("ratings"), F.sum("user").alias("users"), (F.sum("s") / F.sum("n")).alias("average"))
    )
    return totals.join(names, "number", "left").select(
        F.col("number").isNotNull().alias("by_genre"), *years[:2], "genre", *years[2:], "ratings", "users", "average"
    )
