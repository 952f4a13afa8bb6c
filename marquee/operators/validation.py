"""Row validation for the catalogue and the ratings.

Each table has one ordered list of rules.  A row's ``reason`` is the text of the
first rule it fails, or null when it passes every rule, so a row is counted
once.  The same expression drives the clean rows, the rejected rows and the
load counts, and all of it stays inside whole-stage code generation.

Columns bind by name.  A column of the wrong type is refused when the plan is
built, with the wording the row rules use ("movieId must be numeric, got: ...").
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import number_text, split_genres, strip_control

# Lowest and highest valid rating.
MIN_STARS = 0.0
MAX_STARS = 5.0

# Reported as the failed count when an input cannot be read at all.
UNREADABLE_FAILED = 2**63 - 1

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType)


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def _require(df: DataFrame, name: str, label: str, kinds: tuple, what: str) -> None:
    if name not in df.columns:
        raise ValueError(f"missing column {name!r}")
    dt = df.schema[name].dataType
    if not isinstance(dt, kinds):
        raise TypeError(f"{label} must be {what}, got: {_type_name(dt)}")


def check_movie_columns(df: DataFrame) -> None:
    """Refuse a catalogue frame whose columns are missing or wrongly typed."""
    _require(df, "movie_id", "movieId", _INTEGRAL, "numeric")
    _require(df, "title", "title", (T.StringType,), "String")
    _require(df, "genres", "genres", (T.StringType,), "String")


def check_rating_columns(df: DataFrame) -> None:
    """Refuse a ratings frame whose columns are missing or wrongly typed."""
    _require(df, "user_id", "userId", _INTEGRAL, "numeric")
    _require(df, "movie_id", "movieId", _INTEGRAL, "numeric")
    _require(df, "rating", "rating", _FRACTIONAL, "numeric")
    _require(df, "ts", "timestamp", _INTEGRAL, "numeric")


def _first_failure(rules: list[tuple[Column, Column]]) -> Column:
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, reason) if expr is None else expr.when(failed, reason)
    return expr


def movie_rules() -> list[tuple[Column, Column]]:
    """Catalogue rules in evaluation order: (fails when, reason)."""
    title = F.col("title")
    return [
        (F.col("movie_id").isNull(), F.lit("movieId cannot be null")),
        # Emptiness is tested before trimming: an all-space title is valid.
        (title == F.lit(""), F.lit("title cannot be empty")),
        (title.isNull(), F.lit("title cannot be null")),
    ]


def rating_rules(
    min_stars: float = MIN_STARS, max_stars: float = MAX_STARS
) -> list[tuple[Column, Column]]:
    """Rating rules in evaluation order: (fails when, reason)."""
    rating = F.col("rating")
    out_of_range = F.isnan(rating) | ~rating.between(F.lit(min_stars), F.lit(max_stars))
    return [
        (F.col("user_id").isNull(), F.lit("userId cannot be null")),
        (F.col("movie_id").isNull(), F.lit("movieId cannot be null")),
        (rating.isNull(), F.lit("rating cannot be null")),
        (
            out_of_range,
            F.concat(
                F.lit(f"rating must be between {min_stars!r} and {max_stars!r}, got: "),
                number_text(rating),
            ),
        ),
        (F.col("ts").isNull(), F.lit("timestamp cannot be null")),
    ]


def movie_reason() -> Column:
    """Reason of the first movie rule a row fails; null when valid."""
    return _first_failure(movie_rules())


def rating_reason(min_stars: float = MIN_STARS, max_stars: float = MAX_STARS) -> Column:
    """Reason of the first rating rule a row fails; null when valid."""
    return _first_failure(rating_rules(min_stars, max_stars))


def rating_is_valid(min_stars: float = MIN_STARS, max_stars: float = MAX_STARS) -> Column:
    """True exactly when ``rating_reason`` is null, written as a plain predicate.

    A conjunction of null checks and a range reaches the Parquet scan as pushed
    filters, which the reason expression cannot.
    """
    rating = F.col("rating")
    return (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("ts").isNotNull()
        & rating.isNotNull()
        & rating.between(F.lit(min_stars), F.lit(max_stars))
        & ~F.isnan(rating)
    )


def movie_is_valid() -> Column:
    """True exactly when ``movie_reason`` is null."""
    return (
        F.col("movie_id").isNotNull()
        & F.col("title").isNotNull()
        & (F.col("title") != F.lit(""))
    )


def clean_movies(raw: DataFrame) -> DataFrame:
    """Valid catalogue rows in clean form: 64-bit id, trimmed title, genre list.

    Repeated rows and repeated ids are all kept.
    """
    check_movie_columns(raw)
    return raw.where(movie_is_valid()).select(
        F.col("movie_id").cast("bigint").alias("movie_id"),
        strip_control("title").alias("title"),
        split_genres("genres").alias("genres"),
    )


def rejected_movies(raw: DataFrame) -> DataFrame:
    """Each rejected catalogue row, raw values unchanged, with its reason."""
    check_movie_columns(raw)
    return (
        raw.select(
            F.col("movie_id").cast("bigint").alias("movie_id"),
            "title",
            "genres",
            movie_reason().alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def clean_ratings(
    raw: DataFrame, min_stars: float = MIN_STARS, max_stars: float = MAX_STARS
) -> DataFrame:
    """Valid ratings with ids widened to 64 bits; repeats kept, values unchanged."""
    check_rating_columns(raw)
    return raw.where(rating_is_valid(min_stars, max_stars)).select(
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        F.col("ts").cast("bigint").alias("ts"),
    )


def rejected_ratings(
    raw: DataFrame, min_stars: float = MIN_STARS, max_stars: float = MAX_STARS
) -> DataFrame:
    """Each rejected rating row, raw values unchanged, with its reason."""
    check_rating_columns(raw)
    return (
        raw.select(
            F.col("user_id").cast("bigint").alias("user_id"),
            F.col("movie_id").cast("bigint").alias("movie_id"),
            F.col("rating").cast("double").alias("rating"),
            F.col("ts").cast("bigint").alias("ts"),
            rating_reason(min_stars, max_stars).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def load_counts(raw: DataFrame, valid: Column, source: str) -> DataFrame:
    """One row: source, total, valid and failed counts, from a single scan."""
    return raw.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("valid")
    ).select(
        F.lit(source).alias("source"),
        "total",
        "valid",
        (F.col("total") - F.col("valid")).alias("failed"),
    )


def validation_counts(raw_movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Total, valid and failed rows of the catalogue and of the ratings."""
    check_movie_columns(raw_movies)
    check_rating_columns(raw_ratings)
    return load_counts(raw_movies, movie_is_valid(), "movies").unionByName(
        load_counts(raw_ratings, rating_is_valid(), "ratings")
    )


def reject_reason_counts(raw_movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Rows rejected per table and exact reason text."""
    movies = rejected_movies(raw_movies).select(F.lit("movies").alias("source"), "reason")
    ratings = rejected_ratings(raw_ratings).select(F.lit("ratings").alias("source"), "reason")
    return (
        movies.unionByName(ratings)
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass
class ValidatedLoad:
    """Outcome of a validated load.

    ``clean`` holds the valid rows in clean form and ``rejected`` every other
    row with its reason.  ``counts()`` computes total, valid and failed rows on
    demand in one pass; ``rating_histogram()`` counts valid ratings per value.  When the input could not be read, ``error`` carries the
    message, both frames are empty and the failed count is 2**63 - 1.
    """

    clean: DataFrame
    rejected: DataFrame
    source: str
    raw: DataFrame | None = None
    valid_expr: Column | None = None
    error: str | None = None
    _counts: tuple[int, int, int] | None = field(default=None, repr=False)

    def counts(self) -> tuple[int, int, int]:
        """(total, valid, failed); runs one aggregation the first time."""
        if self._counts is None:
            if self.error is not None:
                self._counts = (0, 0, UNREADABLE_FAILED)
            else:
                row = load_counts(self.raw, self.valid_expr, self.source).first()
                self._counts = (row["total"], row["valid"], row["failed"])
        return self._counts

    def rating_histogram(self) -> DataFrame:
        """Valid rows per distinct rating value, ascending (ratings loads only)."""
        if "rating" not in self.clean.columns:
            raise ValueError("a rating histogram needs a ratings load")
        return (
            self.clean.groupBy("rating")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("rating")
        )

    def counts_frame(self) -> DataFrame:
        """The counts as a one-row DataFrame (source, total, valid, failed)."""
        if self.error is not None:
            spark = self.clean.sparkSession
            return spark.createDataFrame(
                [(self.source, 0, 0, UNREADABLE_FAILED)],
                "source string, total bigint, valid bigint, failed bigint",
            )
        return load_counts(self.raw, self.valid_expr, self.source)


def validate_movies(raw: DataFrame) -> ValidatedLoad:
    """Validate a raw catalogue frame."""
    return ValidatedLoad(
        clean=clean_movies(raw),
        rejected=rejected_movies(raw),
        source="movies",
        raw=raw,
        valid_expr=movie_is_valid(),
    )


def validate_ratings(raw: DataFrame) -> ValidatedLoad:
    """Validate a raw ratings frame."""
    return ValidatedLoad(
        clean=clean_ratings(raw),
        rejected=rejected_ratings(raw),
        source="ratings",
        raw=raw,
        valid_expr=rating_is_valid(),
    )
