"""The files-to-files flagship run.

Loads delivered movie and rating CSV files, validates both (counting total,
valid and failed rows), ranks movies by mean high rating and writes the
result as one headed CSV file and one JSON Lines file.  Parameters are
checked before anything is read, with every violation reported together.
When a stage comes out empty the job stops with a message naming the first
empty stage and writes nothing.

Only actions the answer needs are run: the result (at most ``top_n`` rows)
is computed once and checkpointed, and the stages are counted only to
explain an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import validation as v
from marquee.operators.ranking import rank_order, top_n, with_rank
from marquee.operators.transforms import filter_min_rating
from marquee.plans.loads import load
from marquee.plans.requests import ERROR_PREFIX, check_parameters
from marquee.plans.top_movies import ranked_candidates
from marquee.sources.csv_files import read_movies_csv, read_ratings_csv
from marquee.sources.schemas import MOVIES, RATINGS, RAW_MOVIES_CSV, RAW_RATINGS_CSV
from marquee.sources.sinks import write_csv, write_jsonl
from marquee.storage import checkpoint

RESULT_SCHEMA = "title string, count bigint, average double"


@dataclass
class JobResult:
    """Outcome of a run: ``message`` is None on success, else why it stopped."""

    rows: DataFrame
    message: str | None = None
    counts: dict[str, tuple[int, int, int]] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.message is None


def load_movies_files(spark: SparkSession, path: str) -> v.ValidatedLoad:
    """Validated catalogue from CSV files; unreadable input gives an error load."""
    return load(spark, lambda: read_movies_csv(spark, path), v.validate_movies, RAW_MOVIES_CSV, MOVIES, "movies")


def load_ratings_files(spark: SparkSession, path: str) -> v.ValidatedLoad:
    """Validated ratings from CSV files; unreadable input gives an error load."""
    return load(spark, lambda: read_ratings_csv(spark, path), v.validate_ratings, RAW_RATINGS_CSV, RATINGS, "ratings")


def _number(x: float) -> str:
    # Parameters are printed as the JVM prints doubles ('3.0', '4.5').
    return repr(float(x))


def run_top_movies_job(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output_path: str,
    min_rating: float = 3.0,
    min_count: int = 10,
    top_n_rows: int = 10,
) -> JobResult:
    """Run the flagship from files to files; see the module docstring."""
    errors = check_parameters(
        movies_path, ratings_path, output_path, min_rating, min_count, top_n_rows
    )
    empty = spark.createDataFrame([], RESULT_SCHEMA)
    if errors:
        return JobResult(empty, ERROR_PREFIX + ", ".join(errors))

    movies = load_movies_files(spark, movies_path)
    ratings = load_ratings_files(spark, ratings_path)
    counts = {"movies": movies.counts(), "ratings": ratings.counts()}

    best = top_n(
        ranked_candidates(movies.clean, ratings.clean, min_rating, min_count), top_n_rows
    )
    ranked = with_rank(best, rank_order(), "rank").transform(checkpoint)
    if ranked.isEmpty():
        if movies.clean.isEmpty():
            message = "No valid movies loaded"
        elif ratings.clean.isEmpty():
            message = "No valid ratings loaded"
        elif filter_min_rating(ratings.clean, min_rating).isEmpty():
            message = f"No ratings >= {_number(min_rating)} found"
        else:
            message = "No movies meet criteria"
        return JobResult(empty, message, counts)

    csv_path = f"{output_path.rstrip('/')}/top_movies.csv"
    json_path = f"{output_path.rstrip('/')}/top_movies.json"
    write_csv(ranked, csv_path)
    write_jsonl(ranked, json_path)
    rows = ranked.orderBy("rank").select("title", "count", "average")
    return JobResult(rows, None, counts, [csv_path, json_path])
