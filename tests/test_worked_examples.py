"""Results worked out by hand over a few made-up rows: repeats, conflicts, orphans and invalid values."""

from __future__ import annotations

import pytest

from marquee import runs
from tests.comparison import diff, spark_rows

DAY = 86400
MOVIES = [
    (1, "Ant (1999)", "Drama|War"),
    (1, "Ant II", "Drama"),
    (2, "Bee", "drama|War|War"),
    (2, "Bee", "drama|War|War"),
    (3, " Cat\t", None),
    (4, "Bee", ""),
    (None, "No id", "War"),
    (5, "", "War"),
]
RATINGS = [
    (1, 1, 4.0, 10),
    (1, 1, 4.0, 10),
    (1, 1, 2.0, 20),
    (1, 2, 3.0, DAY),
    (2, 1, 5.0, DAY + 1),
    (2, 9, 1.0, 5),
    (3, 2, float("nan"), 5),
    (None, 1, 3.0, 5),
    (4, 2, 7.5, 5),
]
ANTS = (("Ant (1999)", ["Drama", "War"]), ("Ant II", ["Drama"]))
RANGE = "rating must be between 0.0 and 5.0, got: "
EXPECTED = {
    "join_ratings_movies": [(*row, *ant) for row in (*RATINGS[:3], RATINGS[4]) for ant in ANTS]
    + [(1, 2, 3.0, DAY, "Bee", ["drama", "War", "War"])] * 2,
    "stage_counts": [
        ("raw_movies", 8), ("valid_movies", 6), ("raw_ratings", 9), ("valid_ratings", 6),
        ("filtered_ratings", 4), ("grouped", 2), ("qualifying", 0), ("returned", 0),
    ],
    "reject_reason_counts": [
        ("movies", "movieId cannot be null", 1), ("movies", "title cannot be empty", 1),
        ("ratings", RANGE + "7.5", 1), ("ratings", RANGE + "NaN", 1), ("ratings", "userId cannot be null", 1),
    ],
    "genre_vocabulary": [("Drama", 1, 2), ("War", 2, 5), ("drama", 1, 2)],
    "genre_stats": [("Drama", 1, 4, 3.75), ("War", 2, 5, 3.6), ("drama", 1, 1, 3.0)],
    "genre_pairs": [("Drama", "War", 1), ("War", "drama", 1)],
    "movie_id_conflicts": [(1, 2, 2), (2, 2, 1)],
    "title_collisions": [("Bee", 2)],
    "unrated_movies": [(3, 1), (4, 1)],
    "orphan_ratings": [(2, 9, 1.0, 5)],
    "user_stats": [(1, 4, 2, 3.25, 10, DAY), (2, 2, 2, 3.0, 5, DAY + 1)],
    "daily_rating_stats": [(0, 4, 2, 2.75), (1, 2, 2, 4.0)],
    "repeated_user_movie_pairs": [(1, 1, 3, 2, 10, 20)],
    "latest_rating_per_pair": [(1, 1, 2.0, 20), (1, 2, 3.0, DAY), (2, 1, 5.0, DAY + 1), (2, 9, 1.0, 5)],
    "movie_rating_spread": [(1, 4, 3.75, (4.75 / 3) ** 0.5, 2.0, 5.0), (2, 1, 3.0, None, 3.0, 3.0), (9, 1, 1.0, None, 1.0, 1.0)],
    "null_profile": [
        ("movies", "movie_id", 8, 1), ("movies", "title", 8, 0), ("movies", "genres", 8, 1),
        ("ratings", "user_id", 9, 1), ("ratings", "movie_id", 9, 0), ("ratings", "rating", 9, 0), ("ratings", "ts", 9, 0),
    ],
    "duplicate_rating_rows": [(1, 1, 4.0, 10, 2)],
    "most_rated_movies": [(1, "Ant (1999)", 4), (1, "Ant II", 4), (2, "Bee", 1), (2, "Bee", 1)],
}
NEW_YEAR_2020, NEW_YEAR_2021 = 1577836800, 1609459200
# Other ratings, where these queries find something.
MORE = {
    "top_movies_in_period": (
        [(user, 3, 4.0, NEW_YEAR_2020) for user in range(5)] + [(5, 3, 2.0, NEW_YEAR_2020), (6, 3, 5.0, NEW_YEAR_2021), (7, 4, 5.0, NEW_YEAR_2020)],
        [("Cat", 5, 4.0)],
    ),
    # 31 * user + movie is a multiple of 10 for the first and last row; movie 7 has no other rating.
    "held_out_mean_baseline": ([(1, 9, 3.0, 1), (2, 9, 4.0, 1), (3, 7, 2.0, 1)], [(2, 1, 2.5**0.5, 1.5)]),
    "top_movies_per_genre": (
        [(user, movie, 6.0 - movie, 1) for user in range(10) for movie in (1, 2)],
        [
            ("Drama", 1, 1, "Ant (1999)", 10, 5.0), ("Drama", 2, 1, "Ant II", 10, 5.0),
            ("War", 1, 1, "Ant (1999)", 10, 5.0), ("War", 2, 1, "Ant II", 10, 5.0), ("War", 3, 2, "Bee", 10, 4.0), ("War", 4, 2, "Bee", 10, 4.0),
            ("drama", 1, 2, "Bee", 10, 4.0), ("drama", 2, 2, "Bee", 10, 4.0),
        ],
    ),
}


def _store(spark, folder, ratings):
    spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string").write.parquet(f"{folder}/movies.parquet")
    spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, ts bigint").write.parquet(f"{folder}/ratings.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _store(spark, str(tmp_path_factory.mktemp("tables")), RATINGS)


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(spark, folder, name):
    assert diff(spark_rows(getattr(runs, name)(spark, folder)), EXPECTED[name]) is None


@pytest.mark.parametrize("name", MORE)
def test_worked_example_with_other_ratings(spark, scratch, name):
    ratings, expected = MORE[name]
    assert diff(spark_rows(getattr(runs, name)(spark, _store(spark, scratch, ratings))), expected) is None
