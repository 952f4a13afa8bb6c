"""Schemas of the raw and clean relations."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw catalogue as delivered in CSV files: ids read as 32-bit integers.
RAW_MOVIES_CSV = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

# Raw ratings as delivered in CSV files.
RAW_RATINGS_CSV = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Clean catalogue rows.
MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

# Clean ratings.
RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)

# Column names that the delivered CSV headers must carry, in order.
MOVIES_HEADER = ("movieId", "title", "genres")
RATINGS_HEADER = ("userId", "movieId", "rating", "timestamp")

# Delivered files held as a table of lines.
FILE_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """DDL text of a flat schema, as from_csv takes it."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
