"""Incremental jobs that keep tables current across runs.

Each job keeps its tables and the ledger of what it has taken in under one
folder, and changes them in one commit (see ``marquee.versions``).  So a file
or batch counts exactly once, wherever a run stops, and a run without new
input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import split_genres, strip_control
from marquee.functions.time import rated_year
from marquee.operators import validation as v
from marquee.sources.line_tables import file_headers, scan_movie_lines, scan_rating_lines
from marquee.storage import saved
from marquee.versions import Change, Tables

# --- delivered files ------------------------------------------------------------------

FILES = "file string, header string, header_ok boolean, lines_read bigint, lines_kept bigint, lines_rejected bigint"
REJECTED = "file string, line_no int, line string, reason string"
RATING_ROWS = "user_id bigint, movie_id bigint, rating double, ts bigint, file string"
CATALOGUE = "movie_id bigint, title string, genres array<string>, file string, line_no int"


def _take_in(tables: Tables, change: Change, lines: DataFrame, kind: str, scan, reason: Column, clean: dict[str, Column]) -> DataFrame | None:
    """Add the files not taken in before; return their kept rows, or None without new files.

    Lines are parsed and written once, apart by whether they are kept.  Only
    rejected ones keep their text.
    """
    known = tables.log(f"{kind}_files", FILES)
    headers = saved(file_headers(lines.join(known.select("file"), "file", "left_anti"), kind))
    if headers.isEmpty():
        return None
    trusted = lines.join(headers.where("header_ok").select("file"), "file", "left_semi")
    parsed = scan(trusted, keep=("file", "line_no", "line")).withColumn("reason", reason)
    kept = F.col("reason").isNull()
    stored = change.append(
        f"{kind}_lines",
        parsed.select(
            *(F.when(kept, value).alias(name) for name, value in clean.items()),
            "file",
            "line_no",
            F.when(~kept, F.col("line")).alias("line"),
            "reason",
            kept.alias("kept"),
        ),
        "kept",
    )
    counts = stored.groupBy("file").agg(F.count(F.lit(1)).alias("lines_read"), F.count_if("kept").alias("lines_kept"))
    number = lambda name: F.coalesce(name, F.lit(0))
    change.append(
        f"{kind}_files",
        headers.join(counts, "file", "left").select(
            "file",
            "header",
            "header_ok",
            number("lines_read").alias("lines_read"),
            number("lines_kept").alias("lines_kept"),
            (number("lines_read") - number("lines_kept")).alias("lines_rejected"),
        ),
    )
    return stored.where("kept")


def file_ledger(tables: Tables, kind: str) -> DataFrame:
    """Every file taken in: its header, whether it passed, and lines read, kept and rejected."""
    return tables.log(f"{kind}_files", FILES)


def refused_files(tables: Tables, kind: str) -> DataFrame:
    """Files that gave no rows because their header fails, with the reason."""
    return file_ledger(tables, kind).where("not header_ok").select("file", "header", F.lit("header check failed").alias("reason"))


def rejected_lines(tables: Tables, kind: str) -> DataFrame:
    """Lines that no rule let pass, with the first reason."""
    return tables.log(f"{kind}_lines", f"{REJECTED}, kept boolean").where("not kept").drop("kept")


def take_in_ratings(tables: Tables, change: Change, lines: DataFrame) -> DataFrame | None:
    """Add new rating files to ``change``; return their clean ratings, or None without new files."""
    v.check_rating_columns(scan_rating_lines(lines))
    ids = {name: F.col(name).cast("bigint") for name in ("user_id", "movie_id")}
    clean = ids | {"rating": F.col("rating"), "ts": F.col("ts")}
    return _take_in(tables, change, lines, "ratings", scan_rating_lines, v.rating_reason(), clean)


def ingest_rating_files(lines: DataFrame, store: str) -> bool:
    """Take in rating files not seen before from a table of delivered lines.

    ``ingested_ratings`` returns the kept rows, ``rejected_lines`` and
    ``refused_files`` what was quarantined, and ``file_ledger`` the files.
    Returns whether there were new files.
    """
    tables = Tables(lines.sparkSession, store)
    with tables.change() as change:
        return take_in_ratings(tables, change, lines) is not None


def ingested_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Kept rows of all files taken in: user_id, movie_id, rating, ts, file."""
    return Tables(spark, store).log("ratings_lines", f"{RATING_ROWS}, kept boolean").where("kept").drop("kept")


def merge_catalogue(tables: Tables, change: Change, lines: DataFrame) -> DataFrame | None:
    """Let the last kept line of each movie id win, by file name and line number."""
    clean = {
        "movie_id": F.col("movie_id").cast("bigint"),
        "title": strip_control("title"),
        "genres": split_genres("genres"),
    }
    kept = _take_in(tables, change, lines, "movies", scan_movie_lines, v.movie_reason(), clean)
    if kept is None:
        return None
    current = tables.current("catalogue", CATALOGUE)
    merged = (
        current.unionByName(kept.select(*current.columns))
        .groupBy("movie_id")
        .agg(F.max(F.struct("file", "line_no", "title", "genres")).alias("last"))
        .select("movie_id", "last.title", "last.genres", "last.file", "last.line_no")
    )
    return change.replace("catalogue", merged)


def upsert_movie_files(lines: DataFrame, store: str) -> bool:
    """Merge delivered movie files into the catalogue kept under ``store``.

    Files apply in name order and lines in line order, in whatever order they
    arrive; for each movie id the last kept line wins.  Files whose header
    fails are quarantined, and so are rejected lines.  Returns whether there
    were new files.
    """
    tables = Tables(lines.sparkSession, store)
    with tables.change() as change:
        return merge_catalogue(tables, change, lines) is not None


def current_catalogue(spark: SparkSession, store: str) -> DataFrame:
    """The catalogue: movie_id, title, genres, and the file and line_no they came from."""
    return Tables(spark, store).current("catalogue", CATALOGUE)


# --- rating sums per movie --------------------------------------------------------------

SUMS = "movie_id bigint, count bigint, rating_sum double"


def rating_sums(ratings: DataFrame, *key: str) -> DataFrame:
    """Count and sum of ratings for each key."""
    return ratings.groupBy(*key).agg(F.count(F.lit(1)).alias("count"), F.sum("rating").alias("rating_sum"))


def added(*sums: DataFrame, key: tuple[str, ...] = ("movie_id",)) -> DataFrame:
    """Several tables of sums as one."""
    together = sums[0]
    for more in sums[1:]:
        together = together.unionByName(more)
    return together.groupBy(*key).agg(F.sum("count").alias("count"), F.sum("rating_sum").alias("rating_sum"))


def merge_rating_batches(ratings: DataFrame, store: str, batch: Column, at_once: int = 1000) -> int:
    """Add batches of clean ratings to the sums per movie kept under ``store``.

    ``batch`` gives each rating's batch, a whole number.  A batch is added once,
    in the commit that also records it: delivering it again changes nothing,
    and ratings that come later need a batch of their own.  The oldest
    ``at_once`` batches share a commit, so a restart goes on with the first
    ones not merged.  Only sums per batch and movie are kept between commits.
    Returns the number of batches merged.
    """
    tables = Tables(ratings.sparkSession, store)
    given = ratings.withColumn("batch", batch.cast("bigint"))
    new = given.join(tables.log("merged", "batch bigint"), "batch", "left_anti")
    sums = saved(rating_sums(new, "batch", "movie_id"))
    left, count = sums.select("batch").distinct(), 0
    while batches := [row["batch"] for row in left.orderBy("batch").limit(at_once).collect()]:
        due = sums.where(F.col("batch").between(batches[0], batches[-1]))
        with tables.change() as change:
            change.replace("stats", added(tables.current("stats", SUMS), due.drop("batch")))
            change.append("merged", due.select("batch").distinct())
        left, count = left.where(F.col("batch") > batches[-1]), count + len(batches)
    return count


def current_stats(spark: SparkSession, store: str) -> DataFrame:
    """The merged statistics: movie_id, count, rating_sum, average."""
    stats = Tables(spark, store).current("stats", SUMS)
    return stats.withColumn("average", F.col("rating_sum") / F.col("count"))


# --- publish clean ratings by year ------------------------------------------------------


def publish_by_year(ratings: DataFrame, path: str) -> DataFrame:
    """Write clean ratings as Parquet partitioned by ``rated_year``; read them back.

    Dynamic partition overwrite: a rerun replaces exactly the years it
    writes, and running twice gives the same table.  Rows are rebalanced by
    year before the write, so each task writes few files; adaptive execution
    splits a year that holds a large share of the rows into several
    advisory-sized tasks instead of one.
    """
    out = ratings.withColumn("rated_year", rated_year("ts"))
    (
        out.hint("rebalance", "rated_year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("rated_year")
        .parquet(path)
    )
    back = ratings.sparkSession.read.parquet(path)
    return back.select(
        "user_id", "movie_id", "rating", "ts", F.col("rated_year").cast("int").alias("rated_year")
    )
