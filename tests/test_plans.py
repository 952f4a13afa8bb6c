"""Physical plans keep to the shape that scales."""

from __future__ import annotations

import contextlib
import io
import re

from marquee import runs


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan(spark, data_root):
    df = runs.top_movies(spark, f"{data_root}/sf0.001")
    text = _formatted(df)
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text and "partial_avg" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(ts), IsNotNull(rating)" in text
    assert "GreaterThanOrEqual(rating,3.0)" in text


def test_top_k_per_group_limits_before_shuffle(spark, data_root):
    df = runs.top_movies_per_genre(spark, f"{data_root}/sf0.001")
    df.collect()
    text = _formatted(df)
    assert "WindowGroupLimit" in text


def test_distinct_count_is_split_by_user(spark, data_root):
    text = _formatted(runs.distinct_raters(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(movie_id#" in text and "user_id" in text


def test_trailing_window_groups_are_bounded(spark, data_root):
    text = _formatted(runs.trailing_movie_average(spark, f"{data_root}/sf0.001"))
    assert re.search(r"hashpartitioning\(movie_id#\d+L?, bucket#\d+L?, \d+\)", text)
    assert re.search(r"windowspecdefinition\(movie_id#\d+L?, bucket#\d+L?, day#\d+L? ASC", text)
    assert "specifiedwindowframe(RangeFrame, -29, currentrow$())" in text
