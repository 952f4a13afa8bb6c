"""Profiles and samples over built rows, against plain Python."""

from __future__ import annotations

import math
import statistics
from collections import Counter

from marquee.operators.profiling import (
    movie_count_buckets,
    rating_histogram,
    rating_summary,
    sample_rows,
)

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def test_sample_is_a_bounded_sub_multiset(spark):
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (2, 1, 3.5, 11), (3, 2, 0.0, -5), (4, 3, 5.0, 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for n in (0, 2, 5, 9):
        got = [tuple(r) for r in sample_rows(df, n).collect()]
        assert len(got) == min(n, len(rows))
        assert not Counter(got) - Counter(rows)


def test_histogram_counts_each_value_in_ascending_order(spark):
    values = [0.0, 0.5, 3.8, 3.8, 5.0, 5.0, 5.0, 2.5]
    df = spark.createDataFrame([(i, 1, v, 0) for i, v in enumerate(values)], SCHEMA)
    got = [(r.rating, r["count"]) for r in rating_histogram(df).collect()]
    assert got == sorted(Counter(values).items())


def test_summary_counts_raw_values_and_nan(spark):
    values = [4.0, 45.0, -10.0, 3.8, None]
    df = spark.createDataFrame([(i, 1, v, 0) for i, v in enumerate(values)], SCHEMA)
    row = rating_summary(df).first()
    present = [v for v in values if v is not None]
    assert row["count"] == len(present)
    assert math.isclose(row["mean"], statistics.fmean(present), rel_tol=1e-12)
    assert math.isclose(row["stddev"], statistics.stdev(present), rel_tol=1e-12)
    assert (row["min"], row["max"]) == (min(present), max(present))

    with_nan = spark.createDataFrame([(1, 1, 4.0, 0), (2, 1, float("nan"), 0)], SCHEMA)
    row = rating_summary(with_nan).first()
    assert row["count"] == 2 and math.isnan(row["mean"]) and math.isnan(row["max"])


def test_count_buckets_are_powers_of_two(spark):
    per_movie = {1: 1, 2: 2, 3: 3, 4: 4, 5: 7, 6: 8, 7: 1000}
    rows = [(u, m, 3.0, 0) for m, n in per_movie.items() for u in range(n)]
    got = {r.bucket: (r.movies, r.ratings, r.min_count, r.max_count)
           for r in movie_count_buckets(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {}
    for n in per_movie.values():
        b = n.bit_length() - 1
        movies, ratings, lo, hi = expected.get(b, (0, 0, n, n))
        expected[b] = (movies + 1, ratings + n, min(lo, n), max(hi, n))
    assert got == expected
