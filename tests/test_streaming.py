"""Streams over arriving files: restarts neither lose nor double-count rows."""

from __future__ import annotations

import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from marquee import runs
from marquee.operators import transforms
from marquee.operators import validation as v
from marquee.streaming import ratings_stream as rs


def _split_into_files(spark, data_dir, folder, parts=3):
    """Cut the ratings table into ``parts`` files that arrive one by one."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{data_dir}/ratings.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{folder}/ratings-{i}.parquet")
    return folder


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_movie_stats_stream_restart(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    source = _split_into_files(spark, data_dir, f"{scratch}/all")
    arriving = f"{scratch}/in"
    os.makedirs(arriving)
    out = f"{scratch}/out"
    for i in range(2):
        os.link(f"{source}/ratings-{i}.parquet", f"{arriving}/ratings-{i}.parquet")
    rs.run_movie_stats(rs.read_rating_stream(spark, arriving), out)
    os.link(f"{source}/ratings-2.parquet", f"{arriving}/ratings-2.parquet")
    rs.run_movie_stats(rs.read_rating_stream(spark, arriving), out)  # restart
    rs.run_movie_stats(rs.read_rating_stream(spark, arriving), out)  # nothing new
    got = {r.movie_id: (r["count"], round(r.average, 9)) for r in rs.read_movie_stats(spark, out).collect()}
    expected = {
        r.movie_id: (r["count"], round(r.average, 9))
        for r in transforms.movie_stats(runs.ratings(spark, data_dir)).collect()
    }
    assert got == expected
    # One stored row per movie, however many batches there were.
    assert rs.Tables(spark, out).current("sums", "movie_id bigint").count() == len(expected)


def test_a_repeated_batch_is_not_added_twice(spark, scratch, monkeypatch):
    """The stream stops after its table was changed and before Spark noted the batch as done."""
    rows = [(1, 7, 4.0, 5), (2, 7, 2.0, 90_000), (2, None, 2.0, 5)]
    spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint").write.parquet(f"{scratch}/in")
    changed = rs.Tables.change

    @contextmanager
    def stopping(self, label=None):
        with changed(self, label) as change:
            yield change
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(Exception):
        patch.setattr(rs.Tables, "change", stopping)
        rs.run_daily_movie_stats(rs.read_rating_stream(spark, f"{scratch}/in"), f"{scratch}/out")
    for _ in range(2):
        rs.run_daily_movie_stats(rs.read_rating_stream(spark, f"{scratch}/in"), f"{scratch}/out")
        found = sorted(map(tuple, rs.read_daily_movie_stats(spark, f"{scratch}/out").collect()))
        assert found == [(7, 0, 1, 4.0), (7, 1, 1, 2.0)]


def test_validation_stream_routes_each_row_once(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    source = _split_into_files(spark, data_dir, f"{scratch}/in")
    out = f"{scratch}/out"
    rs.run_validation(rs.read_rating_stream(spark, source), out)
    rs.run_validation(rs.read_rating_stream(spark, source), out)
    raw = spark.read.parquet(f"{data_dir}/ratings.parquet")
    assert _rows(rs.read_validated(spark, out, "valid")) == _rows(v.clean_ratings(raw))
    quarantined = rs.read_validated(spark, out, "quarantine")
    assert _rows(quarantined) == _rows(v.rejected_ratings(raw))


def test_top_movies_stream_matches_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    source = _split_into_files(spark, data_dir, f"{scratch}/in")
    out = f"{scratch}/out"
    movies = runs.movies(spark, data_dir)
    rs.run_top_movies(rs.read_rating_stream(spark, source), movies, out)
    got = [tuple(r) for r in rs.read_top_movies(spark, out).select("title", "count", "average").collect()]
    expected = [tuple(r) for r in runs.top_movies(spark, data_dir).collect()]
    assert [g[:2] for g in got] == [e[:2] for e in expected]


def test_daily_stream_keeps_late_rows(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    source = _split_into_files(spark, data_dir, f"{scratch}/in")
    out = f"{scratch}/out"
    rs.run_daily_movie_stats(rs.read_rating_stream(spark, source), out)
    got = rs.read_daily_movie_stats(spark, out)
    clean = runs.ratings(spark, data_dir)
    assert got.agg(F.sum("count")).first()[0] == clean.count()


def test_heavy_hitters_guarantees(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    source = _split_into_files(spark, data_dir, f"{scratch}/in", parts=4)
    clean = runs.ratings(spark, data_dir)
    n = clean.count()
    true = {r.movie_id: r["count"] for r in clean.groupBy("movie_id").count().collect()}
    for counters in (2000, 25):
        out = f"{scratch}/out-{counters}"
        rs.run_heavy_hitters(rs.read_rating_stream(spark, source), out, counters=counters)
        summary = keyed = rs.keyed_log.read_last_batch(spark, f"{out}/summary", rs.SUMMARY_SCHEMA)
        est = {r.movie_id: r.est_count for r in keyed.where("movie_id IS NOT NULL").collect()}
        assert summary.where("movie_id IS NULL").first()["est_count"] == n
        assert len(est) <= counters
        for m, c in true.items():
            e = est.get(m, 0)
            assert c - n / (counters + 1) <= e <= c
    reported = {r.movie_id for r in rs.read_heavy_hitters(spark, f"{scratch}/out-2000").collect()}
    assert {m for m, c in true.items() if c >= 0.01 * n} <= reported
    assert not {m for m in reported if true[m] < 0.009 * n}
