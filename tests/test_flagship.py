"""The flagship ranking and its stages on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import transforms as t
from marquee.operators.ranking import rank_order, global_positions
from marquee.plans import top_movies as flagship

MOVIES = "movie_id bigint, title string, genres array<string>"
RATINGS = "user_id bigint, movie_id bigint, rating double, ts bigint"


def _ratings(spark, pairs):
    return spark.createDataFrame(
        [(i, m, float(r), 1000 + i) for i, (m, r) in enumerate(pairs)], RATINGS
    )


def test_filter_and_normalise(spark):
    df = _ratings(spark, [(7, 0.0), (8, 1.5), (9, 3.0), (9, 3.0), (12, 4.5)])
    assert [t.filter_min_rating(df, x).count() for x in (-1.0, 1.5, 3.1, 4.6)] == [5, 4, 1, 0]
    norm = sorted((r.movie_id, r.normalized) for r in t.normalize_ratings(df, 3.0).collect())
    assert norm == [(7, 0.0), (8, 0.5), (9, 1.0), (9, 1.0), (12, 1.5)]
    try:
        t.normalize_ratings(df, 0.0)
        raise AssertionError("a zero maximum must be refused")
    except ValueError:
        pass
    nan = spark.createDataFrame([(1, 1, float("nan"), 1)], RATINGS)
    assert t.filter_min_rating(nan, 3.0).count() == 0


def test_movie_stats(spark):
    pairs = [(7, 4.5), (8, 0.5), (7, 3.5), (9, 2), (8, 2), (7, 4), (8, 2)]
    got = {r.movie_id: (r["count"], r.average) for r in t.movie_stats(_ratings(spark, pairs)).collect()}
    assert got == {7: (3, 4.0), 8: (3, 1.5), 9: (1, 2.0)}
    assert t.movie_stats(spark.createDataFrame([], RATINGS)).count() == 0


def _stats_fixture(spark):
    # Movie 5 has no statistics, and statistics 6 have no movie.
    titles = ["Quiet Harbour", "Copper Sky", "Night Ferry", "Amber Road", "Lost Index"]
    movies = spark.createDataFrame([(i + 1, title, []) for i, title in enumerate(titles)], MOVIES)
    stats = spark.createDataFrame(
        [(1, 40, 3.5), (2, 9, 3.5), (3, 3, 4.75), (4, 25, 2.25), (6, 99, 5.0)],
        "movie_id bigint, count bigint, average double",
    )
    return movies, stats


def _titles(df):
    return [r.title for r in df.collect()]


def test_join_filter_order_top_n(spark):
    from marquee.operators.ranking import top_n

    movies, stats = _stats_fixture(spark)

    def run(n, min_count):
        joined = t.join_movie_stats(t.filter_min_count(stats, min_count), movies)
        return _titles(top_n(joined, n))

    assert run(10, 1) == ["Night Ferry", "Copper Sky", "Quiet Harbour", "Amber Road"]
    assert run(10, 9) == ["Copper Sky", "Quiet Harbour", "Amber Road"]
    assert run(2, 1) == ["Night Ferry", "Copper Sky"]
    assert run(1, 10) == ["Quiet Harbour"]


def test_ties_break_by_title_then_id(spark):
    from marquee.operators.ranking import top_n

    movies = spark.createDataFrame([(i, chr(ord("A") + i), []) for i in range(8)][::-1], MOVIES)
    stats = spark.createDataFrame([(i, 10, 4.0) for i in range(8)], "movie_id bigint, count bigint, average double")
    assert _titles(top_n(t.join_movie_stats(stats, movies), 3)) == ["A", "B", "C"]
    # Code-point order: 'B' < 'Z' < 'a' < 'É'.
    movies = spark.createDataFrame([(1, "a", []), (2, "É", []), (3, "Z", []), (4, "B", [])], MOVIES)
    stats = spark.createDataFrame([(i, 10, 4.0) for i in range(1, 5)], "movie_id bigint, count bigint, average double")
    assert _titles(top_n(t.join_movie_stats(stats, movies), 4)) == ["B", "Z", "a", "É"]


def test_threshold_applies_before_aggregation(spark):
    movies = spark.createDataFrame([(1, "A", []), (2, "B", []), (3, "C", [])], MOVIES)
    ratings = _ratings(spark, [(1, 5), (1, 5), (1, 1), (2, 4), (2, 4), (2, 4), (3, 5), (3, 1), (3, 1)])
    got = [tuple(r) for r in flagship.top_movies(movies, ratings, 4.0, 2, 10).collect()]
    assert got == [("A", 2, 5.0), ("B", 3, 4.0)]


def test_ranked_movies_from_ratings(spark):
    movies = spark.createDataFrame([(1, "Copper Sky", []), (2, "Night Ferry", []), (3, "Amber Road", [])], MOVIES)
    # Two of Copper Sky's and all of Amber Road's ratings miss the threshold.
    ratings = _ratings(spark, [(1, 5.0), (1, 1.0), (1, 4.0), (1, 0.5), (2, 3.5), (2, 4.0), (2, 4.5), (3, 3.0), (3, 3.0)])
    got = flagship.ranked_movies(movies, ratings, 3.5, 2, 3).collect()
    assert [tuple(r[c] for c in ("rank", "title", "count", "average")) for r in got] == [
        (1, "Copper Sky", 2, 4.5), (2, "Night Ferry", 3, 4.0)
    ]


def test_repeated_catalogue_ids_multiply_rows(spark):
    movies = spark.createDataFrame([(1, "One", []), (1, "Uno", [])], MOVIES)
    ratings = _ratings(spark, [(1, 4.0)] * 10)
    assert sorted(_titles(flagship.top_movies(movies, ratings))) == ["One", "Uno"]


def test_top_n_is_prefix_of_top_n_plus_one(spark, data_root):
    from marquee import runs

    m, r = runs.movies(spark, f"{data_root}/sf0.001"), runs.ratings(spark, f"{data_root}/sf0.001")
    a = flagship.top_movies(m, r, 3.0, 2, 5).collect()
    b = flagship.top_movies(m, r, 3.0, 2, 6).collect()
    assert a == b[:5]


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 5000).select(
        F.col("id").alias("movie_id"),
        (F.col("id") % 7).cast("double").alias("average"),
        F.concat(F.lit("t"), (F.col("id") % 13).cast("string")).alias("title"),
    ).repartition(5)
    placed = global_positions(df, rank_order()).collect()
    by_pos = sorted(placed, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 5001))
    keys = [(-r.average, r.title, r.movie_id) for r in by_pos]
    assert keys == sorted(keys)
