"""Approximate summaries stay within their stated error, checked by brute force."""

from __future__ import annotations

import math

from marquee import runs
from marquee.operators import sketches


def test_distinct_raters_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r.movie_id: r.users for r in runs.distinct_raters(spark, data_dir).collect()}
    est = {r.movie_id: r.est_users for r in runs.distinct_raters_approx(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    for m, x in exact.items():
        if x <= 10:
            assert est[m] == x
        else:
            assert abs(est[m] - x) <= 0.05 * x


def _positions(sorted_values, value):
    lo = sorted_values.index(value) + 1
    hi = len(sorted_values) - sorted_values[::-1].index(value)
    return lo, hi


def test_movie_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ratings = runs.ratings(spark, data_dir)
    values = {}
    for r in ratings.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in runs.movie_rating_quantiles_approx(spark, data_dir).collect():
        vs = sorted(values[r.movie_id])
        assert r["count"] == len(vs)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * len(vs)))
            lo, hi = _positions(vs, got)
            slack = max(1, 0.01 * len(vs))
            assert lo - slack <= target <= hi + slack


def test_global_quantiles(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    vs = sorted(r.rating for r in runs.ratings(spark, data_dir).select("rating").collect())
    got = runs.rating_quantiles_approx(spark, data_dir).collect()
    assert [r.q for r in got] == list(sketches.RATING_QUANTILES)
    for r in got:
        target = math.ceil(r.q * len(vs))
        lo, hi = _positions(vs, r.value)
        slack = max(1, 0.001 * len(vs))
        assert lo - slack <= target <= hi + slack
