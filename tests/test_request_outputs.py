"""Answering run requests writes each answer under its output path and
records every request's status."""

from __future__ import annotations

import glob
import json

from marquee.plans.requests import _target, answer_requests, publish_answers

REQUESTS = "request_id bigint, submitted_at timestamp, movies_path string, ratings_path string, output_path string, min_rating double, min_count bigint, top_n int"


def test_publish_writes_answers_and_status(spark, scratch):
    movies = spark.createDataFrame(
        [(1, "Alpha", ["Drama"]), (2, "Beta", []), (3, "Gamma", ["Comedy"])],
        "movie_id bigint, title string, genres array<string>",
    )
    ratings = spark.createDataFrame(
        [(u, 1, 4.0, 0) for u in range(3)]
        + [(u, 2, 5.0, 0) for u in range(3)]
        + [(u, 3, 3.0, 0) for u in range(3)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    requests = spark.sql(
        """SELECT * FROM VALUES
          (1, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', 'out/one', 3.0D, 2L, 2),
          (1, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', 'out/one', 3.0D, 2L, 2),
          (2, TIMESTAMP'2024-01-01', '', 'r.csv', 'out/two', 3.0D, 0L, 2),
          (3, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', 'out/three', double('NaN'), 1L, 5),
          (4, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', '../outside', 4.5D, 1L, 5),
          (5, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', 'out/five', 4.5D, 9L, 5),
          (6, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', '_state/answers', 3.0D, 1L, 1),
          (7, TIMESTAMP'2024-01-01', 'm.csv', 'r.csv', 'out/one/', 5.0D, 1L, 1)
        AS t(request_id, submitted_at, movies_path, ratings_path, output_path, min_rating, min_count, top_n)"""
    )
    answers = answer_requests(requests, movies, ratings)
    stored = publish_answers(answers, requests, movies, ratings, scratch)
    assert sorted((r.request_id, r.rank, r.title) for r in stored.collect()) == [
        (1, 1, "Beta"), (1, 2, "Alpha"), (4, 1, "Beta"), (6, 1, "Beta"), (7, 1, "Beta"),
    ]

    status = {r.request_id: (r.status, r.message) for r in spark.read.parquet(f"{scratch}/_state/request_status").collect()}
    assert status[1] == ("answered", None)
    assert status[2] == (
        "invalid", "Configuration errors: Movies path is required, minCount must be >= 1"
    )
    assert status[3] == ("empty", "No ratings >= NaN found")
    assert status[4][0] == "refused"
    assert status[6][0] == "refused"
    assert status[7] == ("refused", "Output path is taken by request 1")
    assert status[5] == ("empty", "No movies meet criteria")

    csv_files = glob.glob(f"{scratch}/out/one/top_movies.csv/part-*.csv")
    assert len(csv_files) == 1
    with open(csv_files[0]) as f:
        assert f.read().splitlines() == ["title,count,average", "Beta,3,5.0", "Alpha,3,4.0"]
    json_files = glob.glob(f"{scratch}/out/one/top_movies.json/part-*.json")
    with open(json_files[0]) as f:
        assert [json.loads(line)["title"] for line in f] == ["Beta", "Alpha"]
    assert not glob.glob(f"{scratch}/../outside")
    assert not glob.glob(f"{scratch}/out/three/*")


def test_any_number_of_thresholds_is_answered(spark):
    movies = spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Gamma")], "movie_id bigint, title string")
    ratings = spark.createDataFrame([(1, 4.0), (2, 5.0), (3, 3.0)], "movie_id bigint, rating double")
    requests = spark.range(20_000).selectExpr(
        "id AS request_id", "'m' AS movies_path", "'r' AS ratings_path", "'o' AS output_path",
        "id / 4000 AS min_rating", "1L AS min_count", "3 AS top_n",
    )
    answers = answer_requests(requests, movies, ratings, salts=2)
    counts = {(r["rank"], r.title): r["count"] for r in answers.groupBy("rank", "title").count().collect()}
    assert counts == {(1, "Beta"): 20_000, (2, "Alpha"): 16_001, (3, "Gamma"): 12_001}


def test_output_paths_stay_in_allowed_folders():
    target = lambda path: _target(path, "/jobs/one", ["s3://results/", "/shared"])
    assert target("a//b/") == "/jobs/one/a/b"
    assert target("s3://results/a") == "s3://results/a"
    assert target("/shared/a/b") == "/shared/a/b"
    assert {target(p) for p in ("/sharedx/a", "/shared/../a", "s3://other/a", "../a", "_state/a", "/", "/shared/")} == {None}


def test_answers_do_not_depend_on_the_number_of_salts(spark, data_root):
    from marquee import runs

    data_dir = f"{data_root}/sf0.001"
    requests = runs.table(spark, data_dir, "run_requests")
    movies, ratings = runs.movies(spark, data_dir), runs.ratings(spark, data_dir)
    one = answer_requests(requests, movies, ratings, salts=1)
    salted = answer_requests(requests, movies, ratings, salts=7)
    rows = sorted(tuple(r) for r in one.collect())
    assert rows and rows == sorted(tuple(r) for r in salted.collect())
