"""Readers for delivered CSV files on a file system.

The raw readers bind columns by position with a declared schema and turn
unreadable cells into nulls (``PERMISSIVE``), so one bad cell never costs a
row that the validation rules would accept.  ``read_*_checked`` instead make
Spark verify every file's header against the required names and fail the read
when one does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.line_tables import CSV_OPTIONS
from marquee.sources.schemas import (
    MOVIES_HEADER,
    RATINGS_HEADER,
    RAW_MOVIES_CSV,
    RAW_RATINGS_CSV,
)


def _reader(spark: SparkSession, schema: T.StructType, **options):
    opts = {**CSV_OPTIONS, "header": "true", "recursiveFileLookup": "true", **options}
    return spark.read.schema(schema).options(**opts)


def read_movies_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Raw catalogue rows (movie_id INT, title, genres) from headed CSV files."""
    return _reader(spark, RAW_MOVIES_CSV, **options).csv(path)


def read_ratings_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Raw rating rows (user_id INT, movie_id INT, rating, ts) from headed CSV files."""
    return _reader(spark, RAW_RATINGS_CSV, **options).csv(path)


def _checked(spark, path, raw: T.StructType, names: tuple[str, ...], options) -> DataFrame:
    named = T.StructType(
        [T.StructField(n, f.dataType) for n, f in zip(names, raw.fields)]
    )
    df = _reader(spark, named, enforceSchema="false", **options).csv(path)
    return df.select(*[F.col(n).alias(f.name) for n, f in zip(names, raw.fields)])


def read_movies_csv_checked(spark: SparkSession, path: str, **options) -> DataFrame:
    """As ``read_movies_csv``, but every file's header must be movieId,title,genres."""
    return _checked(spark, path, RAW_MOVIES_CSV, MOVIES_HEADER, options)


def read_ratings_csv_checked(spark: SparkSession, path: str, **options) -> DataFrame:
    """As ``read_ratings_csv``, but every header must be userId,movieId,rating,timestamp."""
    return _checked(spark, path, RAW_RATINGS_CSV, RATINGS_HEADER, options)


def read_delimited(
    spark: SparkSession,
    path: str,
    header: bool = True,
    delimiter: str = ",",
    infer_schema: bool = True,
    **options,
) -> DataFrame:
    """Any delimited text with an optional header; names and types inferred.

    Schema inference reads the data once more; pass a schema through
    ``spark.read`` instead when the layout is known.
    """
    return (
        spark.read.options(**options)
        .option("header", str(header).lower())
        .option("sep", delimiter)
        .option("inferSchema", str(infer_schema).lower())
        .csv(path)
    )
