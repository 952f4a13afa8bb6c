"""Validated loads of dirty CSV files: exact valid and failed counts."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.operators import validation
from marquee.operators.validation import UNREADABLE_FAILED
from marquee.plans.job import load_movies_files, load_ratings_files
from marquee.plans.loads import load as load_validated
from marquee.sources.schemas import RATINGS, RAW_RATINGS_CSV


def _file(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


MOVIE_HEADER = "movieId,title,genres"
RATING_HEADER = "userId,movieId,rating,timestamp"

# Made-up CSV lines for the test; many are malformed on purpose.
CASES = [
    (
        "movies",
        [MOVIE_HEADER, "1,One,Drama", "2,Two,Comedy|Drama", "3,Three,Action", "4,Four,x", "5,Five,y",
         "6,Six,", "7,Seven", "abc,Text id,Drama", "8,,Drama"],
        (9, 7, 2),
    ),
    ("movies", [MOVIE_HEADER, "abc,A,x", ",B,y", "12345678901234567890,C,z"], (3, 0, 3)),
    ("ratings", [RATING_HEADER, "1,1,4.0,1", "2,1,3.5,2", "3,2,5.0,3", "4,2,0.0,4", "5,3,2.5,5",
                 "abc,1,4.0,6", "6,1,-1.0,7", "7,1,6.0,8", "8,1,,9", "9,1,4.0,noon"], (10, 5, 5)),
    ("ratings", [RATING_HEADER, "1,1,0.0,1", "2,1,5.0,1", "3,1,0.5,1", "4,1,4.5,1"], (4, 4, 0)),
    ("ratings", [RATING_HEADER, "1,1,-0.5,1", "2,1,5.5,1", "3,1,10.0,1", "4,1,-10.0,1"], (4, 0, 4)),
    ("movies", [MOVIE_HEADER], (0, 0, 0)),
    ("ratings", [RATING_HEADER], (0, 0, 0)),
]


@pytest.mark.parametrize("kind, lines, counts", CASES)
def test_load_counts(spark, scratch, kind, lines, counts):
    folder = _file(scratch, f"{kind}.csv", lines)
    load = (load_movies_files if kind == "movies" else load_ratings_files)(spark, folder)
    assert load.error is None
    assert load.counts() == counts
    assert load.clean.count() == counts[1]
    assert load.rejected.count() == counts[2]


@pytest.mark.parametrize("loader", [load_movies_files, load_ratings_files])
def test_unreadable_path_reports_without_raising(spark, scratch, loader):
    load = loader(spark, os.path.join(scratch, "absent"))
    assert load.error
    assert load.counts() == (0, 0, UNREADABLE_FAILED)
    assert load.clean.count() == 0


def test_damage_inside_a_file_is_reported(spark, scratch):
    # Made-up damage: a compressed file cut off in the middle.
    lines = "\n".join([RATING_HEADER, *(f"{i},{i * i},4.0,{i * 7919}" for i in range(20_000))])
    with open(f"{scratch}/ratings.csv.gz", "wb") as file:
        file.write(gzip.compress(lines.encode())[:50_000])
    load = load_ratings_files(spark, scratch)
    assert load.error and load.counts() == (0, 0, UNREADABLE_FAILED)


def test_failures_besides_the_input_are_raised(spark):
    # A made-up failure while rows are counted.
    failing = lambda: spark.range(3).select(
        *(F.when(F.col("id") < 5, F.raise_error(F.lit("no space left"))).cast(f.dataType).alias(f.name) for f in RAW_RATINGS_CSV)
    )
    with pytest.raises(PySparkException, match="no space left"):
        load_validated(spark, failing, validation.validate_ratings, RAW_RATINGS_CSV, RATINGS, "ratings")
