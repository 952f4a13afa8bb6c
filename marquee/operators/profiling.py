"""Profiles of the raw and clean tables: counts, nulls, spreads and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, ascending by value."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count")).orderBy("rating")


def rating_summary(raw_ratings: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the raw rating column.

    NaN is a value here: it counts, it makes the mean and stddev NaN, and it
    is the maximum since Spark orders NaN above every number.
    """
    r = F.col("rating")
    return raw_ratings.agg(
        F.count(r).alias("count"),
        F.avg(r).alias("mean"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls of every column, one scan per table.

    ``tables`` maps a source name to its frame; each yields one row per column.
    """
    parts = []
    for source, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
        ]
        stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        parts.append(
            df.agg(*aggs).selectExpr(
                f"'{source}' AS source",
                f"stack({len(df.columns)}, {stacked}) AS (column_name, nulls)",
                "_rows AS rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "column_name", "rows", "nulls")


def duplicate_rating_rows(raw_ratings: DataFrame) -> DataFrame:
    """Rating rows delivered two or more times, with their copy count.

    Grouping treats null as equal to null and NaN as equal to NaN.
    """
    return (
        raw_ratings.groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def power_of_two_bucket(count) -> F.Column:
    """floor(log2(count)) for a positive integer, exactly: bit length minus one."""
    return (F.length(F.bin(count)) - F.lit(1)).cast("int")


def movie_count_buckets(ratings: DataFrame) -> DataFrame:
    """How ratings spread over movies in power-of-two count buckets."""
    per_movie = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_movie.withColumn("bucket", power_of_two_bucket(F.col("n")))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.sum("n").cast("bigint").alias("ratings"),
            F.min("n").alias("min_count"),
            F.max("n").alias("max_count"),
        )
    )


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Per movie: count, mean, sample stddev (null for one rating), min, max."""
    r = F.col("rating")
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(r).alias("average"),
        F.stddev_samp(r).alias("stddev"),
        F.min(r).alias("min"),
        F.max(r).alias("max"),
    )


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A bounded sample of at most ``n`` rows; which rows is unspecified."""
    return df.limit(int(n))
