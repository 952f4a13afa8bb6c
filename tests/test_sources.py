"""CSV files and line tables read alike; headers are checked; sinks round-trip."""

from __future__ import annotations

import os

import pytest

from marquee.operators import validation as v
from marquee.sources import csv_files, sinks


def _write(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def _lines_table(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


# Made-up delivered lines for the test; several are malformed on purpose.
MOVIE_LINES = [
    "movieId,title,genres",
    '1,"A, The",x',
    "2,\tTab\t,x",
    '4,"",x',
    "5,   ,x",
    "6,Short",
    "7,Long,x,extra",
    "3000000000,Big,x",
    " 9,Padded,x",
    "",
    '8,"He said ""hi"", ok",Drama',
]
RATING_LINES = [
    "userId,movieId,rating,timestamp",
    "1,1,NaN,5",
    "0,-1,0.0,-5",
    ",,9.0,",
    '1,2,"4.0","7"',
    "1,2,4,1.5e9",
    "   ",
]


def test_csv_edge_cases(spark, scratch):
    _write(scratch, "movies.csv", MOVIE_LINES)
    raw = csv_files.read_movies_csv(spark, scratch)
    clean = {r.movie_id: r.title for r in v.clean_movies(raw).collect()}
    assert clean == {1: "A, The", 2: "Tab", 5: "", 6: "Short", 7: "Long", 8: 'He said "hi", ok'}
    reasons = sorted(r.reason for r in v.rejected_movies(raw).collect())
    assert reasons == ["movieId cannot be null", "movieId cannot be null", "title cannot be null"]


def test_delimited_infers_types(spark, scratch):
    _write(scratch, "t.tsv", ["a\tb", "1\tx", "2\ty"])
    df = csv_files.read_delimited(spark, scratch, header=True, delimiter="\t")
    assert df.columns == ["a", "b"]
    assert dict(df.dtypes)["a"] == "int"


def test_sinks_round_trip(spark, scratch):
    # Made-up titles with commas, quotes, non-Latin letters and an empty one.
    rows = [(1, 'Comma, The', 12, 4.5), (2, 'Say "hi"', 11, 4.25), (3, "Ъязхлэ", 10, 4.0), (4, "", 10, 3.5)]
    ranked = spark.createDataFrame(rows, "rank int, title string, count bigint, average double")
    sinks.write_csv(ranked, f"{scratch}/top_movies.csv")
    sinks.write_jsonl(ranked, f"{scratch}/top_movies.json")
    sinks.write_csv(ranked, f"{scratch}/top_movies.csv")  # replaces the earlier output
    parts = [p for p in os.listdir(f"{scratch}/top_movies.csv") if p.startswith("part-")]
    assert len(parts) == 1
    with open(f"{scratch}/top_movies.csv/{parts[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == "title,count,average"
    back = [tuple(r) for r in sinks.read_result_csv(spark, f"{scratch}/top_movies.csv").collect()]
    assert back == [(t or None, c, a) for _, t, c, a in rows]
    back = [tuple(r) for r in sinks.read_result_jsonl(spark, f"{scratch}/top_movies.json").collect()]
    assert back == [(t, c, a) for _, t, c, a in rows]


def test_delimited_files_of_any_layout(spark, scratch):
    from marquee.sources.csv_files import read_delimited

    layouts = {"comma": ("id,name\n1,a\n2,b\n", {}), "tab": ("id\tname\n1\ta\n2\tb\n", {"delimiter": "\t"}), "bare": ("1,a\n2,b\n", {"header": False})}
    for name, (content, options) in layouts.items():
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write(content)
        df = read_delimited(spark, f"{scratch}/{name}.txt", **options)
        assert df.columns == (["_c0", "_c1"] if name == "bare" else ["id", "name"])
        assert sorted(map(tuple, df.collect())) == [(1, "a"), (2, "b")]
