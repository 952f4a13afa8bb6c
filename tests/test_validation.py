"""Validation rules on single rows and small tables built here."""

from __future__ import annotations

import math

import pytest

from marquee.operators import validation as v

MOVIE_DDL = "movie_id int, title string, genres string"
RATING_DDL = "user_id int, movie_id int, rating double, ts bigint"


def test_genres_split_trim_and_empty(spark):
    rows = [
        (1, "A", ""),
        (2, "B", None),
        (3, "C", "Action||Comedy|"),
        (4, "  Padded  ", " Action ||Drama|"),
        (5, "E", "comedy|Comedy|comedy"),
        (6, "F", "(no genres listed)"),
        (7, "G", "Drama\t"),
    ]
    got = {r.movie_id: (r.title, r.genres) for r in v.clean_movies(spark.createDataFrame(rows, MOVIE_DDL)).collect()}
    assert got[1] == ("A", [])
    assert got[2] == ("B", [])
    assert got[3] == ("C", ["Action", "Comedy"])
    assert got[4] == ("Padded", ["Action", "Drama"])
    assert got[5][1] == ["comedy", "Comedy", "comedy"]
    assert got[6][1] == ["(no genres listed)"]
    assert got[7][1] == ["Drama"]


def test_movie_reasons_in_rule_order(spark):
    rows = [
        (None, None, "x"),  # fails id and title: id wins
        (1, "", "x"),
        (2, None, "x"),
        (3, "   ", "x"),  # all spaces: valid, becomes ''
        (4, "\tTab\n", None),
    ]
    df = spark.createDataFrame(rows, MOVIE_DDL)
    reasons = sorted((r.movie_id or -1, r.reason) for r in v.rejected_movies(df).collect())
    assert reasons == [
        (-1, "movieId cannot be null"),
        (1, "title cannot be empty"),
        (2, "title cannot be null"),
    ]
    clean = {r.movie_id: r.title for r in v.clean_movies(df).collect()}
    assert clean == {3: "", 4: "Tab"}
    assert v.clean_movies(df).schema.simpleString() == (
        "struct<movie_id:bigint,title:string,genres:array<string>>"
    )


def test_rating_reasons_and_bounds(spark):
    rows = [
        (1, 1, 0.0, 1),
        (1, 2, 5.0, 1),
        (1, 3, 3.8, -5),
        (0, -1, 0.5, 0),
        (None, None, 9.0, None),
        (1, None, 1.0, 1),
        (1, 1, None, 1),
        (1, 1, -0.5, 1),
        (1, 1, 5.5, 1),
        (1, 1, 45.0, 1),
        (1, 1, float("nan"), 1),
        (1, 1, 2.0, None),
    ]
    df = spark.createDataFrame(rows, RATING_DDL)
    assert v.clean_ratings(df).count() == 4
    reasons = [r.reason for r in v.rejected_ratings(df).collect()]
    assert sorted(reasons) == sorted(
        [
            "userId cannot be null",
            "movieId cannot be null",
            "rating cannot be null",
            "rating must be between 0.0 and 5.0, got: -0.5",
            "rating must be between 0.0 and 5.0, got: 5.5",
            "rating must be between 0.0 and 5.0, got: 45.0",
            "rating must be between 0.0 and 5.0, got: NaN",
            "timestamp cannot be null",
        ]
    )
    counts = v.validation_counts(spark.createDataFrame([], MOVIE_DDL), df).collect()
    assert {r.source: (r.total, r.valid, r.failed) for r in counts}["ratings"] == (12, 4, 8)


def test_wrong_column_types_fail_at_plan_time(spark):
    df = spark.createDataFrame([("a", "t", "g")], "movie_id string, title string, genres string")
    with pytest.raises(TypeError, match="movieId must be numeric, got: string"):
        v.clean_movies(df)
    df = spark.createDataFrame([(1, 2, 3, 4)], "user_id int, movie_id int, rating int, ts bigint")
    with pytest.raises(TypeError, match="rating must be numeric, got: int"):
        v.clean_ratings(df)
    df = spark.createDataFrame([(1, 2, "g")], "movie_id int, title int, genres string")
    with pytest.raises(TypeError, match="title must be String"):
        v.clean_movies(df)


def test_valid_plus_rejected_is_everything(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet")
    assert v.clean_ratings(raw).count() + v.rejected_ratings(raw).count() == raw.count()
    raw = spark.read.parquet(f"{data_root}/sf0.001/movies.parquet")
    assert v.clean_movies(raw).count() + v.rejected_movies(raw).count() == raw.count()


def test_validated_load_counts(spark):
    df = spark.createDataFrame([(1, "a", "x"), (None, "b", "y"), (2, "", "z")], MOVIE_DDL)
    load = v.validate_movies(df)
    assert load.counts() == (3, 1, 2)
    assert math.isclose(load.counts_frame().first()["failed"], 2)


def test_validated_ratings_offer_a_histogram(spark):
    rows = [(1, 1, 4.0, 1), (2, 1, 4.0, 1), (3, 1, 3.8, 1), (4, 1, 9.0, 1), (5, 1, float("nan"), 1)]
    load = v.validate_ratings(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint"))
    assert [(r.rating, r["count"]) for r in load.rating_histogram().collect()] == [(3.8, 1), (4.0, 2)]
    assert load.counts() == (5, 3, 2)
