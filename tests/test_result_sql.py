"""Every job with result SQL returns the same rows as the SQL states."""

from __future__ import annotations

import os

import pytest

from marquee import runs
from marquee.sql import result_sql
from tests.comparison import diff, duckdb_rows, spark_rows

SQL = result_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_result_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/ratings.parquet"):
        pytest.skip(f"no tables in {data_dir}")
    cols, expected = duckdb_rows(data_dir, SQL[name])
    df = getattr(runs, name)(spark, data_dir)
    assert df.columns == cols
    problem = diff(spark_rows(df), expected)
    assert problem is None, problem
