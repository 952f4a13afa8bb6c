"""Rating history, strictness, lookalike titles, charts and ranking confidence against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from marquee.operators import confidence
from marquee.plans import charts

RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres array<string>"


def _least_squares(rows, penalty=5.0):
    users, movies = (sorted({row[i] for row in rows}) for i in (0, 1))
    size = 1 + len(users) + len(movies)
    table = np.zeros((len(rows), size))
    for i, (user, movie, _) in enumerate(rows):
        table[i, [0, 1 + users.index(user), 1 + len(users) + movies.index(movie)]] = 1
    kept_small = np.diag([0.0] + [penalty] * (size - 1))
    found = np.linalg.solve(table.T @ table + kept_small, table.T @ np.array([row[2] for row in rows]))
    return {movie: found[0] + found[1 + len(users) + i] for i, movie in enumerate(movies)}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_charts_carry_standings_over_quiet_months(spark):
    movies = spark.createDataFrame([(1, "B", []), (1, "A", []), (2, "C", []), (3, "D", [])], MOVIES)
    day = 86400
    rows = [(1, 1, 4.0, -5)] * 2 + [(1, 2, 5.0, 31 * day)] * 2 + [(1, 1, 5.0, 59 * day)] * 20 + [(1, 2, 3.0, 59 * day - 1)] * 2
    rows += [(1, 3, 5.0, 120 * day), (1, 3, 2.0, 0), (1, 3, 5.0, 10**15)]
    monthly = charts.monthly_charts(movies, spark.createDataFrame(rows, RATINGS), date(1970, 1, 1), date(1970, 7, 1), 3.0, 2, 1)
    got = [(row.month.month, row["rank"], row.title, row["count"], row.average) for row in monthly.orderBy("month").collect()]
    late = [(m, 1, "A", 22, pytest.approx(108 / 22)) for m in (3, 4, 5, 6)]
    assert got == [(1, 1, "A", 2, 4.0), (2, 1, "A", 2, 4.0), *late]
    assert [tuple(row) for row in charts.chart_runs(monthly).collect()] == [(1, "A", date(1970, 1, 1), date(1970, 6, 1), 6, 1)]


def test_confidence_equals_plain_draws(spark, monkeypatch):
    """Close averages, some movies just below the least count, repeated ratings, and sliced movies."""
    monkeypatch.setattr(confidence, "RATERS_PER_SLICE", 30)
    chance = random.Random(7)
    rows = []
    for movie in range(30):
        for user in chance.sample(range(400), 8 + 3 * movie):
            rows += [(user, movie, float(min(5, max(2, round(chance.gauss(4.2, 0.8))))), 1)] * chance.choice([1, 1, 2])
    movies = spark.createDataFrame([(m, f"T{m}", []) for m in range(30)], MOVIES)
    got = confidence.ranking_confidence(movies, spark.createDataFrame(rows, RATINGS)).orderBy("rank").collect()

    users = sorted({row[0] for row in rows})
    count, total = np.zeros((len(users), 30)), np.zeros((len(users), 30))
    for user, movie, rating, _ in rows:
        if rating >= 3:
            count[users.index(user), movie] += 1
            total[users.index(user), movie] += rating

    def best(times):
        n, s = times @ count, times @ total
        order = sorted((-round(s[m] / n[m], 9), f"T{m}", m) for m in range(30) if n[m] >= 10)
        return [m for *_, m in order[:10]]

    assert [row.movie_id for row in got] == best(np.ones(len(users)))
    draw = np.random.default_rng(8)
    seen = defaultdict(int)
    for _ in range(4000):
        for movie in best(draw.multinomial(len(users), np.full(len(users), 1 / len(users)))):
            seen[movie] += 1
    for row in got:
        assert row.chance == pytest.approx(seen[row.movie_id] / 4000, abs=0.04)


def test_many_movies_share_a_task(spark, monkeypatch):
    """Movies with few raters are drawn together, and those out of reach not at all."""
    drawn = []
    rows = pd.DataFrame({"movie_id": np.repeat(np.arange(40), 15), "user": np.arange(600) * 7919, "n": 1.0, "slices": 1})
    rows["s"] = np.where(rows["movie_id"] < 4, 5.0, 3.0)
    assert set(rows["movie_id"][confidence._within_reach(rows, 10, 4.8)]) == {0, 1, 2, 3}
    for movie, count, total in confidence._sums_by_movie(rows):
        times = confidence.times_drawn(rows["user"][rows["movie_id"] == movie].to_numpy()).astype(float)
        assert np.allclose(count, times.sum(axis=0)) and np.allclose(total, times.sum(axis=0) * (5 if movie < 4 else 3))
        drawn.append(movie)
    assert drawn == list(range(40))

    raters = spark.createDataFrame(rows)
    plan = confidence._drawn_standings(raters, len(rows), 10)
    assert plan.select("movie_id").distinct().count() == 40
    grouping = plan._jdf.queryExecution().optimizedPlan().toString().split("FlatMapGroupsInPandas [")[1]
    assert grouping.startswith("group#")


def test_charts_of_many_movies_sort_few_standings(spark):
    """More movies than are charted first, many with equal averages."""
    movies = spark.range(600).selectExpr("id as movie_id", "concat('T', id % 250) as title", "array('Drama') as genres")
    ratings = spark.range(2400).selectExpr(
        "id * 7 as user_id", "id % 600 as movie_id", "3 + (id * 37 % 600 % 5) / 2.0D as rating", "(id * 7919 % 150) * 86400 as ts"
    )
    monthly = charts.monthly_charts(movies, ratings, date(1970, 1, 1), date(1970, 7, 1), 3.0, 2, 4)
    rated = [tuple(row) for row in ratings.select("movie_id", "rating", "ts").collect()]
    expected = []
    for month in range(1, 7):
        end = (date(1970, month + 1, 1) - date(1970, 1, 1)).days * 86400
        of_movie = {}
        for movie, rating, ts in rated:
            if ts < end:
                of_movie.setdefault(movie, []).append(rating)
        best = sorted((-sum(r) / len(r), f"T{m % 250}", m, len(r)) for m, r in of_movie.items() if len(r) > 1)[:4]
        expected += [(date(1970, month, 1), rank, m, title, n, -average) for rank, (average, title, m, n) in enumerate(best, 1)]
    assert sorted(tuple(row) for row in monthly.collect()) == expected
    assert "floor" in monthly._jdf.queryExecution().optimizedPlan().toString()
