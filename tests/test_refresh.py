"""The nightly refresh: deliveries in any grouping give one result, wherever a run stops."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.sql import functions as F

from marquee.plans.refresh import current_ranking, refresh_ranking
from tests.test_incremental import _stop_at

MOVIES, RATINGS = "movieId,title,genres", "userId,movieId,rating,timestamp"
# Made-up deliveries: a title that changes, refused files, a bad line, ties and low ratings.
MOVIE_FILES = {
    "m-1.csv": [MOVIES, "1,Ant,Drama", "2,Bee,War", "3,Cat,", "4,Dog,"],
    "m-2.csv": ["title,movieId,genres", "Wrong,1,Drama"],
    "m-3.csv": [MOVIES, "1,Zebra,Drama", ",No id,"],
}
RATING_FILES = {
    "r-1.csv": [RATINGS, "1,1,5.0,1", "2,1,3.0,1", "1,2,4.0,1", "2,2,4.0,1", "3,3,1.0,1"],
    "r-2.csv": [RATINGS, "4,3,5.0,2", "5,3,5.0,2", "6,2,x,2", "6,9,5.0,2", "7,9,5.0,2"],
    "r-3.csv": [RATINGS, "4,4,4.5,3", "5,4,3.5,3"],
    "r-4.csv": [RATINGS],
}
# Cat has 5.0; Bee, Dog and Zebra all have 4.0.  Dog had no place before r-3.csv.
EXPECTED = [
    (1, 1, 3, "Cat", 2, 5.0),
    (2, 2, 2, "Bee", 2, 4.0),
    (3, None, 4, "Dog", 2, 4.0),
]


def _lines(spark, files):
    rows = [(name, at, line) for name, lines in files.items() for at, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def _refresh(spark, store, movies, ratings):
    return refresh_ranking(_lines(spark, MOVIE_FILES).where(movies), _lines(spark, RATING_FILES).where(ratings), store, min_count=2, n=3)


def _rows(ranking):
    return sorted(map(tuple, ranking.collect()))


@pytest.mark.parametrize("order", ["1234", "4321", "3142"])
def test_files_one_by_one(spark, scratch, order):
    for number in order:
        ranking = _refresh(spark, scratch, f"file = 'm-{number}.csv'", f"file = 'r-{number}.csv'")
    assert _rows(ranking) == EXPECTED


def test_all_at_once_and_nothing_new(spark, scratch):
    for _ in range(2):
        assert _rows(_refresh(spark, scratch, "true", "true")) == EXPECTED
    written = spark.read.option("header", True).csv(f"{scratch}/top_movies.csv").collect()
    assert [tuple(row) for row in written] == [("1", "3", "Cat", "2", "5.0"), ("2", "2", "Bee", "2", "4.0"), ("3", "4", "Dog", "2", "4.0")]
    assert spark.read.json(f"{scratch}/top_movies.json").count() == 3


def test_a_stop_at_every_write(spark, scratch, monkeypatch):
    """Each attempt at the second delivery stops one write later, until one succeeds."""
    before = _rows(_refresh(spark, scratch, "file = 'm-1.csv'", "file = 'r-1.csv'"))
    for number in count(1):
        with monkeypatch.context() as patch:
            _stop_at(patch, number)
            try:
                _refresh(spark, scratch, "true", "true")
                break
            except InterruptedError:
                assert _rows(current_ranking(spark, scratch)) == before
    assert number == 8
    assert _rows(current_ranking(spark, scratch)) == EXPECTED


def test_without_deliveries(spark, scratch):
    assert _rows(_refresh(spark, scratch, F.lit(False), F.lit(False))) == []
