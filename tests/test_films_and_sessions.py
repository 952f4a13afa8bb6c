"""Films, sessions, the ratings cube, rater effects and request outcomes on small hand-made tables."""

from __future__ import annotations

import contextlib
import io
import random
from collections import defaultdict
from itertools import product
from marquee.operators import cube, films
from marquee.plans.requests import request_outcomes
from tests.comparison import shuffled_by

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres array<string>"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_chains_of_titles_end_in_one_film(spark):
    """Each id shares a title with the next, listed in no order; empty titles link nothing."""
    chain = [(i, f"T{i // 2}", []) for i in range(200)] + [(i, f"U{(i + 1) // 2}", []) for i in range(200)]
    random.Random(1).shuffle(chain)
    alone = [(500, "", ["War"]), (501, "", []), (501, "", []), (502, "Solo", []), (502, "Alone", [])]
    movies = spark.createDataFrame(chain + alone, MOVIES)
    ratings = spark.createDataFrame([(1, 7, 4.0, 1), (1, 7, 4.0, 1), (2, 150, 1.0, 1), (2, 501, 2.0, 1), (3, 999, 5.0, 1)], RATINGS)
    ids = films.film_ids(movies)
    assert {row.film_id for row in ids.where("movie_id < 500").collect()} == {0}
    assert ids.count() == 203
    assert _rows(films.film_stats(ids, movies, ratings)) == [
        (0, 200, "T0", 3, 3.0),
        (500, 1, "", 0, None),
        (501, 1, "", 1, 2.0),
        (502, 1, "Alone", 0, None),
    ]


def _walk(rows, gap):
    users = defaultdict(list)
    for user, movie, rating, ts in rows:
        users[user].append((ts, movie, rating))
    found = []
    for user, seen in users.items():
        seen.sort()
        parts = [[seen[0]]]
        for row in seen[1:]:
            if row[0] - parts[-1][-1][0] > gap:
                parts.append([])
            parts[-1].append(row)
        found += [
            (user, part[0][0], part[-1][0], len(part), len({m for _, m, _ in part}), sum(r for *_, r in part) / len(part)) for part in parts
        ]
    return sorted(found, key=str)


def test_cube_equals_a_count_per_group(spark):
    listings = [(1, "A (1999)", ["War", "Drama", "War"]), (1, "A (1998)", ["Comedy"]), (2, "B (2001) ", []), (3, "C", ["War"]), (3, "C", ["War"])]
    chance = random.Random(3)
    rated = [(chance.randrange(4), chance.choice([1, 1, 1, 2, 3, 9]), chance.randrange(11) / 2, chance.choice([0, 10**9, 10**15])) for _ in range(200)]
    genres, release, year = {1: {"War", "Drama", "Comedy"}, 2: {None}, 3: {"War"}}, {1: 1998, 2: None, 3: None}, {0: 1970, 10**9: 2001, 10**15: None}
    groups = defaultdict(list)
    for (user, movie, rating, ts), *by in product(rated, *[[True, False]] * 3):
        for genre in (genres[movie] if by[0] else {None}) if movie in genres else ():
            groups[*by, genre, release[movie] if by[1] else None, year[ts] if by[2] else None].append((user, rating))
    expected = [(*key, len(got), len({u for u, _ in got}), sum(r for _, r in got) / len(got)) for key, got in groups.items()]
    columns = "by_genre", "by_release_year", "by_rated_year", "genre", "release_year", "rated_year", "ratings", "users", "average"
    movies = spark.createDataFrame(listings, MOVIES)
    found = cube.ratings_cube(movies, spark.createDataFrame(rated, RATINGS)).select(*columns)
    rounded = lambda rows: sorted(((*row[:-1], round(row[-1], 9)) for row in rows), key=str)
    assert rounded(found.collect()) == rounded(expected)
    assert cube.ratings_cube(movies, spark.createDataFrame([], RATINGS)).count() == 0


def test_cube_shuffles_no_rows_by_user_and_group(spark):
    """A rating counts in up to eight rows for each genre, which are summed up where its user's ratings are."""
    movies, ratings = spark.createDataFrame([(1, "M (1999)", ["a", "b"])], MOVIES), spark.createDataFrame([(1, 1, 3.0, 5)], RATINGS)
    assert not shuffled_by(cube.ratings_cube(movies, ratings), "user_id", "rated_year")


def test_cube_sorts_no_ratings_by_movie(spark):
    """A movie can have a large share of all ratings, which a sort would hold in one task."""
    movies, ratings = spark.createDataFrame([(1, "M (1999)", ["a", "b"])], MOVIES), spark.createDataFrame([(1, 1, 3.0, 5)], RATINGS)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        cube.ratings_cube(movies, ratings).explain()
    assert "ShuffledHashJoin [movie_id" in plan.getvalue() and "Sort [movie_id" not in plan.getvalue()


def test_cube_counts_odd_rows(spark):
    """Unknown users are one user; a missing genre, or none at all, is a genre of its own."""
    movies = spark.createDataFrame([(1, "A", ["War", None]), (2, "B", None), (3, "C", []), (None, "D", ["War"])], MOVIES)
    rated = [(None, 1, 1.0, 0), (None, 2, 2.0, 0), (1, 1, 3.0, 0), (1, 1, 3.0, 0), (1, 3, 5.0, 0), (2, None, 5.0, 0), (2, 9, 5.0, 0)]
    found = cube.ratings_cube(movies, spark.createDataFrame(rated, RATINGS)).where("not by_release_year and not by_rated_year")
    assert _rows(found.select("by_genre", "genre", "ratings", "users", "average")) == [
        (False, None, 5, 2, 2.8),
        (True, "War", 3, 2, 7 / 3),
        (True, None, 5, 2, 2.8),
    ]


def test_request_outcomes(spark):
    """One made-up request for each way to end, and a request sent twice."""
    schema = "request_id bigint, movies_path string, ratings_path string, output_path string, min_rating double, min_count bigint, top_n int"
    asked = [(1, 3.0, 1, 1), (1, 3.0, 1, 1), (2, 4.5, 1, 5), (3, float("nan"), 1, 5), (4, 3.0, 9, 5), (5, 3.0, 0, 5)]
    requests = spark.createDataFrame([(i, "m", "r", " out ", *rest) for i, *rest in asked], schema)
    movies = spark.createDataFrame([(7, "A", []), (7, "B", []), (8, "C", [])], MOVIES)
    ratings = spark.createDataFrame([(1, 7, 4.0, 1), (2, 7, 3.0, 1), (1, 9, 3.5, 1)], RATINGS)
    found = {row.request_id: tuple(row)[1:] for row in request_outcomes(requests, movies, ratings).collect()}
    end = " - pipeline cannot continue"
    assert found == {
        1: (True, "Pipeline completed successfully. Results written to:  out ", 3, 2, 1),
        2: (False, "No ratings >= 4.5 found" + end, 0, 0, 0),
        3: (False, "No ratings >= NaN found" + end, 0, 0, 0),
        4: (False, "No movies meet criteria (minCount >= 9) - try lower minCount", 3, 0, 0),
        5: (False, "Configuration errors: minCount must be >= 1", None, None, None),
    }
    message = lambda m, r: {row.message for row in request_outcomes(requests, m, r).where("request_id < 5").collect()}
    assert message(movies.limit(0), ratings) == {"No valid movies loaded" + end}
    assert message(movies, ratings.limit(0)) == {"No valid ratings loaded" + end}
