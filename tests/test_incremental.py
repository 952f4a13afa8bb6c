"""Incremental jobs: each input lands once across reruns and restarts."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee import runs
from marquee.functions.time import year_index
from marquee.plans import incremental as inc
from marquee.versions import Change, Tables


def _stop_at(monkeypatch, number: int) -> None:
    """Let the ``number``th write of a change fail, after its rows are written."""
    writes, stored = [], Change._stored

    def write(self, *args):
        rows = stored(self, *args)
        writes.append(args)
        if len(writes) == number:
            raise InterruptedError
        return rows

    monkeypatch.setattr(Change, "_stored", write)


def test_a_stop_at_any_write_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    """Made-up deliveries; the second one is interrupted at each of its writes."""
    header = "userId,movieId,rating,timestamp"
    rows = [("r-1.csv", 1, header), ("r-1.csv", 2, "1,1,4.0,5"), ("r-1.csv", 3, "1,x,4.0,5")]
    more = [("r-2.csv", 1, header), ("r-2.csv", 2, "2,1,3.0,6"), ("r-3.csv", 1, "movieId,x"), ("r-3.csv", 2, "2,1,3.0,6")]
    frame = lambda rows: spark.createDataFrame(rows, "file string, line_no int, line string")
    inc.ingest_rating_files(frame(rows), scratch)
    seen = lambda: sorted(map(tuple, inc.ingested_ratings(spark, scratch).collect()))
    before = seen()
    for number in (1, 2):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            _stop_at(patch, number)
            inc.ingest_rating_files(frame(rows + more), scratch)
        assert seen() == before == [(1, 1, 4.0, 5, "r-1.csv")]
    assert inc.ingest_rating_files(frame(rows + more), scratch)
    assert seen() == [*before, (2, 1, 3.0, 6, "r-2.csv")]
    tables = Tables(spark, scratch)
    assert [tuple(row) for row in inc.rejected_lines(tables, "ratings").collect()] == [
        ("r-1.csv", 3, "1,x,4.0,5", "movieId cannot be null")
    ]
    assert [row.file for row in inc.refused_files(tables, "ratings").collect()] == ["r-3.csv"]
    counts = {row.file: tuple(row)[3:] for row in inc.file_ledger(tables, "ratings").collect()}
    assert counts == {"r-1.csv": (2, 1, 1), "r-2.csv": (1, 1, 0), "r-3.csv": (0, 0, 0)}


def test_upsert_last_line_wins(spark, scratch):
    rows = [
        ("m-1.csv", 1, "movieId,title,genres"),
        ("m-1.csv", 2, "1,Old,Drama"),
        ("m-1.csv", 3, "2,Two,Comedy"),
        ("m-2.csv", 1, "movieId,title,genres"),
        ("m-2.csv", 2, "1,New,Drama|War"),
        ("m-2.csv", 3, "1,Newer,War"),
        ("m-2.csv", 4, ",Bad,War"),
        ("m-3.csv", 1, "title,movieId,genres"),
        ("m-3.csv", 2, "Skipped,2,X"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    store = f"{scratch}/cat"
    inc.upsert_movie_files(lines.where("file = 'm-1.csv'"), store)
    inc.upsert_movie_files(lines, store)
    first = sorted(map(tuple, inc.current_catalogue(spark, store).collect()))
    assert first == [(1, "Newer", ["War"], "m-2.csv", 3), (2, "Two", ["Comedy"], "m-1.csv", 3)]
    inc.upsert_movie_files(lines, store)
    assert sorted(map(tuple, inc.current_catalogue(spark, store).collect())) == first
    assert inc.refused_files(Tables(spark, store), "movies").count() == 1
    assert inc.rejected_lines(Tables(spark, store), "movies").count() == 1


def test_merged_batches_equal_one_pass(spark, scratch, monkeypatch):
    year = 31556952
    first = [(1, 10, 4.0, 50 * year), (2, 10, 2.0, 51 * year), (3, 11, 5.0, 51 * year + 9), (6, 11, 0.5, -year)]
    frame = lambda rows: spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, ts bigint")
    stats = lambda: sorted(map(tuple, inc.current_stats(spark, scratch).collect()))
    merge = lambda rows, batch=year_index("ts"): inc.merge_rating_batches(frame(rows), scratch, batch, at_once=1)
    # Stopped while the third batch is written: the first two stay, and the rest follows.
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _stop_at(patch, 5)
        merge(first)
    assert stats() == [(10, 1, 4.0, 4.0), (11, 1, 0.5, 0.5)]
    assert merge(first) == 1
    assert stats() == [(10, 2, 6.0, 3.0), (11, 2, 5.5, 2.75)]
    # Batches that were merged change nothing.
    assert merge(first) == 0
    # New ratings of an old year alone, as a batch of their own, are added.
    late = [(4, 10, 3.0, 50 * year + 5), (5, 12, 1.0, 5000 * year)]
    for merged in (1, 0):
        assert merge(late, F.lit(2_000_001)) == merged
        assert stats() == [(10, 3, 9.0, 3.0), (11, 2, 5.5, 2.75), (12, 1, 1.0, 1.0)]


RESTART = """
import sys
from pyspark.sql import SparkSession
from marquee.storage import job_folder
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", sys.argv[1]).getOrCreate()
print("FOLDER", job_folder(spark, "job", "input"))
"""


def test_another_application_finds_the_same_state(scratch):
    root = Path(inc.__file__).parents[2]
    run = lambda: subprocess.run(
        [sys.executable, "-c", RESTART, scratch], cwd=root, capture_output=True, text=True, timeout=120, check=True
    ).stdout.split("FOLDER ")[1]
    assert run() == run()


def test_publish_replaces_only_written_years(spark, data_root, scratch):
    ratings = runs.ratings(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/published"
    all_rows = inc.publish_by_year(ratings, path).count()
    one_year = ratings.where((F.col("ts") >= 1577836800) & (F.col("ts") < 1609459200))
    inc.publish_by_year(one_year, path)
    assert spark.read.parquet(path).count() == all_rows
    years = {r.rated_year for r in spark.read.parquet(path).select("rated_year").distinct().collect()}
    assert None in years or all(1 <= y <= 9999 for y in years)
