"""Compare a Spark result with expected rows as multisets, with float tolerance."""

from __future__ import annotations

import contextlib
import io
import math
import re
from collections import Counter, defaultdict

import duckdb

TABLES = ("movies", "ratings", "movie_files", "rating_files", "run_requests")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run result SQL over the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _plain(v):
    """Hashable form of a value: lists become tuples, numpy scalars Python ones."""
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _plain(v.item())
    return v


def _split(row) -> tuple[tuple, tuple]:
    """(non-float fields, float fields) of a row."""
    values = [_plain(v) for v in row]
    key = tuple(v for v in values if not isinstance(v, float))
    floats = tuple(v for v in values if isinstance(v, float))
    return key, floats


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def _order(floats: tuple) -> tuple:
    return tuple((1, 0.0) if math.isnan(x) else (0, x) for x in floats)


def diff(spark_rows, expected_rows, rel: float = 1e-9, show: int = 5) -> str | None:
    """None when the two row multisets agree, else a short report.

    Rows are matched on their non-float fields; among rows sharing those,
    float fields are compared in sorted order within relative tolerance
    ``rel``, so last-bit differences of summation order do not count.
    """
    got, want = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(r)
        got[k].append(f)
    for r in expected_rows:
        k, f = _split(r)
        want[k].append(f)
    sizes_a = Counter({k: len(v) for k, v in got.items()})
    sizes_b = Counter({k: len(v) for k, v in want.items()})
    problems = []
    if sizes_a != sizes_b:
        only_a = list((sizes_a - sizes_b).elements())[:show]
        only_b = list((sizes_b - sizes_a).elements())[:show]
        problems.append(f"keys only in spark: {only_a}; only in SQL result: {only_b}")
    for k in sizes_a.keys() & sizes_b.keys():
        a = sorted(got[k], key=_order)
        b = sorted(want[k], key=_order)
        for x, y in zip(a, b):
            if not all(_close(p, q, rel) for p, q in zip(x, y)):
                problems.append(f"{k}: spark {x} vs SQL {y}")
                break
        if len(problems) >= show:
            break
    if not problems:
        return None
    return (
        f"spark {len(spark_rows)} rows, SQL {len(expected_rows)} rows\n  " + "\n  ".join(problems[:show])
    )


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def shuffled_by(df, *columns: str) -> list[str]:
    """The shuffles in the plan of ``df`` that deal rows by all of ``columns``, and maybe more."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    keys = re.findall(r"hashpartitioning\((.*?)\)", plan.getvalue())
    assert keys
    return [found for found in keys if all(re.search(rf"\b{column}#", found) for column in columns)]
