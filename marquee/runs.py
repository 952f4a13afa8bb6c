"""Runnable jobs over a folder of Parquet tables.

Each function takes a SparkSession and the folder holding the tables
(``movies``, ``ratings``, ``movie_files``, ``rating_files``, ``run_requests``,
each stored as ``<name>.parquet``) and returns a lazy DataFrame, except where
a job must persist state or write files first (noted per job).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import year_index
from marquee.operators import activity, catalogue, profiling, ranking, transforms
from marquee.operators import validation as v
from marquee.plans import loads
from marquee.plans import top_movies as flagship
from marquee.sources import line_tables, schemas
from marquee.storage import job_folder, saved


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_movies(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "movies")


def raw_ratings(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "ratings")


def movies(spark, data_dir) -> DataFrame:
    """Clean catalogue rows."""
    return v.clean_movies(raw_movies(spark, data_dir))


def ratings(spark, data_dir) -> DataFrame:
    """Clean ratings."""
    return v.clean_ratings(raw_ratings(spark, data_dir))


# --- validation -------------------------------------------------------------


def clean_movies(spark, data_dir):
    return movies(spark, data_dir)


def clean_ratings(spark, data_dir):
    return ratings(spark, data_dir)


def rejected_movies(spark, data_dir):
    return v.rejected_movies(raw_movies(spark, data_dir))


def rejected_ratings(spark, data_dir):
    return v.rejected_ratings(raw_ratings(spark, data_dir))


def validation_counts(spark, data_dir):
    return v.validation_counts(raw_movies(spark, data_dir), raw_ratings(spark, data_dir))


def reject_reason_counts(spark, data_dir):
    return v.reject_reason_counts(raw_movies(spark, data_dir), raw_ratings(spark, data_dir))


# --- flagship and its stages ---------------------------------------------------


def top_movies(spark, data_dir):
    """The flagship ranking with default parameters (3.0, 10, 10)."""
    return flagship.top_movies(movies(spark, data_dir), ratings(spark, data_dir))


def ranked_movies(spark, data_dir):
    return flagship.ranked_movies(movies(spark, data_dir), ratings(spark, data_dir))


def filter_min_rating(spark, data_dir):
    return transforms.filter_min_rating(ratings(spark, data_dir), 3.0)


def normalize_ratings(spark, data_dir):
    return transforms.normalize_ratings(ratings(spark, data_dir), 5.0)


def movie_stats(spark, data_dir):
    return transforms.movie_stats(ratings(spark, data_dir))


def filter_min_count(spark, data_dir):
    stats = transforms.movie_stats(transforms.filter_min_rating(ratings(spark, data_dir), 3.0))
    return transforms.filter_min_count(stats, 10)


def join_movie_stats(spark, data_dir):
    stats = transforms.movie_stats(transforms.filter_min_rating(ratings(spark, data_dir), 3.0))
    return transforms.join_movie_stats(stats, movies(spark, data_dir))


def join_ratings_movies(spark, data_dir):
    return transforms.join_ratings_movies(ratings(spark, data_dir), movies(spark, data_dir))


def order_movies(spark, data_dir):
    """All joined statistics with their 1-based ranking position.

    Positions come from a distributed global sort; the sorted rows are
    checkpointed once in the shared folder so both uses see the same order.
    """
    joined = join_movie_stats(spark, data_dir)
    placed = ranking.global_positions(joined, ranking.rank_order(), "position")
    return placed.select("position", "movie_id", "title", "count", "average")


def top_n_movies(spark, data_dir):
    return flagship.top_n_movies(movies(spark, data_dir), ratings(spark, data_dir), 10, 50)


def top_movies_in_period(spark, data_dir):
    # 2020-01-01T00:00:00Z inclusive to 2021-01-01T00:00:00Z exclusive.
    return flagship.top_movies_in_period(
        movies(spark, data_dir), ratings(spark, data_dir), 1577836800, 1609459200, 3.0, 5, 10
    )


def most_rated_movies(spark, data_dir):
    return flagship.most_rated_movies(movies(spark, data_dir), ratings(spark, data_dir), 10)


def top_movies_per_genre(spark, data_dir):
    m = movies(spark, data_dir)
    return flagship.top_movies_per_genre(
        m, ratings(spark, data_dir), catalogue.genre_sets(m), 3.0, 10, 5
    )


def stage_counts(spark, data_dir):
    """Rows at each stage of the flagship with its defaults."""
    from marquee.plans.stages import stage_counts as counts

    return counts(raw_movies(spark, data_dir), raw_ratings(spark, data_dir))


def sample_rows(spark, data_dir):
    return profiling.sample_rows(ratings(spark, data_dir), 5)


# --- profiles -------------------------------------------------------------------


def rating_histogram(spark, data_dir):
    return profiling.rating_histogram(ratings(spark, data_dir))


def rating_summary(spark, data_dir):
    return profiling.rating_summary(raw_ratings(spark, data_dir))


def null_profile(spark, data_dir):
    return profiling.null_profile(
        {"movies": raw_movies(spark, data_dir), "ratings": raw_ratings(spark, data_dir)}
    )


def duplicate_rating_rows(spark, data_dir):
    return profiling.duplicate_rating_rows(raw_ratings(spark, data_dir))


def movie_count_buckets(spark, data_dir):
    return profiling.movie_count_buckets(ratings(spark, data_dir))


def movie_rating_spread(spark, data_dir):
    return profiling.movie_rating_spread(ratings(spark, data_dir))


# --- catalogue ------------------------------------------------------------------


def genre_vocabulary(spark, data_dir):
    return catalogue.genre_vocabulary(movies(spark, data_dir))


def genre_stats(spark, data_dir):
    return catalogue.genre_stats(
        catalogue.genre_sets(movies(spark, data_dir)), ratings(spark, data_dir)
    )


def genre_pairs(spark, data_dir):
    return catalogue.genre_pairs(catalogue.genre_sets(movies(spark, data_dir)))


def movie_id_conflicts(spark, data_dir):
    return catalogue.movie_id_conflicts(movies(spark, data_dir))


def title_collisions(spark, data_dir):
    return catalogue.title_collisions(movies(spark, data_dir))


def lookalike_titles(spark, data_dir):
    from marquee.operators.lookalikes import lookalike_titles as lookalikes

    return lookalikes(movies(spark, data_dir), ratings(spark, data_dir))


def unrated_movies(spark, data_dir):
    return catalogue.unrated_movies(movies(spark, data_dir), ratings(spark, data_dir))


def user_genre_affinity(spark, data_dir):
    return catalogue.user_genre_affinity(
        catalogue.genre_sets(movies(spark, data_dir)), ratings(spark, data_dir)
    )


def merge_duplicate_movies(spark, data_dir):
    """Films with their ratings; the film of every movie id is stored as table ``film_ids`` of the job's folder."""
    from marquee.operators import films

    path = f"{job_folder(spark, 'merge_duplicate_movies', data_dir)}/film_ids"
    m = movies(spark, data_dir)
    films.film_ids(m).write.mode("overwrite").parquet(path)
    return films.film_stats(spark.read.parquet(path), m, ratings(spark, data_dir))


def ratings_cube(spark, data_dir):
    from marquee.operators.cube import ratings_cube as cube

    return cube(movies(spark, data_dir), ratings(spark, data_dir))


def orphan_ratings(spark, data_dir):
    return catalogue.orphan_ratings(ratings(spark, data_dir), movies(spark, data_dir))


# --- activity -------------------------------------------------------------------


def user_stats(spark, data_dir):
    return activity.user_stats(ratings(spark, data_dir))


def single_movie_rater_effect(spark, data_dir):
    return activity.single_movie_rater_effect(ratings(spark, data_dir))


def rating_sessions(spark, data_dir):
    from marquee.operators.sessions import rating_sessions as sessions

    return sessions(ratings(spark, data_dir), 1800)


def daily_rating_stats(spark, data_dir):
    return activity.daily_rating_stats(ratings(spark, data_dir))


def distinct_raters(spark, data_dir):
    return activity.distinct_raters(ratings(spark, data_dir))


def repeated_user_movie_pairs(spark, data_dir):
    return activity.repeated_user_movie_pairs(ratings(spark, data_dir))


def latest_rating_per_pair(spark, data_dir):
    return activity.latest_rating_per_pair(ratings(spark, data_dir))


def user_cohort_retention(spark, data_dir):
    return activity.user_cohort_retention(ratings(spark, data_dir))


def movie_launch_velocity(spark, data_dir):
    return activity.movie_launch_velocity(ratings(spark, data_dir), 30)


def monthly_movie_trend(spark, data_dir):
    return activity.monthly_movie_trend(ratings(spark, data_dir))


def history_before_rating(spark, data_dir):
    from marquee.operators.history import history_before_rating as history

    return history(ratings(spark, data_dir), movies(spark, data_dir))


def strictness_adjusted_averages(spark, data_dir):
    from marquee.operators.strictness import adjusted_averages

    return adjusted_averages(activity.latest_rating_per_pair(ratings(spark, data_dir)))


def chart_runs(spark, data_dir):
    """Runs of months in the monthly top ten from 1996 to 2026.

    Every month's chart is stored as table ``charts`` of the job's folder.
    """
    from marquee.plans import charts

    path = f"{job_folder(spark, 'chart_runs', data_dir)}/charts"
    monthly = charts.monthly_charts(movies(spark, data_dir), ratings(spark, data_dir), date(1996, 1, 1), date(2027, 1, 1))
    monthly.write.mode("overwrite").parquet(path)
    return charts.chart_runs(spark.read.parquet(path))


def ranking_confidence(spark, data_dir):
    from marquee.operators.confidence import ranking_confidence as confidence

    return confidence(movies(spark, data_dir), ratings(spark, data_dir))


def trailing_movie_average(spark, data_dir):
    return activity.trailing_movie_average(ratings(spark, data_dir), 30)


# --- delivered files --------------------------------------------------------------


def scan_movies_csv(spark, data_dir):
    return line_tables.scan_movie_lines(table(spark, data_dir, "movie_files"))


def scan_ratings_csv(spark, data_dir):
    return line_tables.scan_rating_lines(table(spark, data_dir, "rating_files"))


def scan_checked_header(spark, data_dir):
    return line_tables.file_headers(table(spark, data_dir, "movie_files"), "movies").unionByName(
        line_tables.file_headers(table(spark, data_dir, "rating_files"), "ratings")
    )


def catalogue_history(spark, data_dir):
    """Accepted lines of delivered movie files (header checked) and what each changed."""
    from marquee.functions.text import split_genres, strip_control

    lines = line_tables.checked_lines(table(spark, data_dir, "movie_files"), "movies")
    parsed = line_tables.scan_movie_lines(lines, keep=("file", "line_no"))
    kept = parsed.where(v.movie_is_valid()).select(
        F.col("movie_id").cast("bigint").alias("movie_id"),
        strip_control("title").alias("title"),
        split_genres("genres").alias("genres"),
        "file",
        "line_no",
    )
    return catalogue.catalogue_history(kept)


def load_movies_validated(spark, data_dir):
    """Clean rows of the delivered movie files.

    Rejected rows, counts and any read error are stored beside them.
    """
    read = lambda: line_tables.scan_movie_lines(table(spark, data_dir, "movie_files"))
    loaded = loads.load(spark, read, v.validate_movies, schemas.RAW_MOVIES_CSV, schemas.MOVIES, "movies")
    return loads.publish(loaded, job_folder(spark, "load_movies_validated", data_dir))


def load_ratings_validated(spark, data_dir):
    """Clean rows of the delivered rating files.

    Rejected rows, counts, the rating histogram and any read error are stored
    beside them.
    """
    read = lambda: line_tables.scan_rating_lines(table(spark, data_dir, "rating_files"))
    loaded = loads.load(spark, read, v.validate_ratings, schemas.RAW_RATINGS_CSV, schemas.RATINGS, "ratings")
    return loads.publish(loaded, job_folder(spark, "load_ratings_validated", data_dir))


# --- sketches, similarity and prediction -------------------------------------------


def distinct_raters_approx(spark, data_dir):
    from marquee.operators.sketches import distinct_raters_approx as approx

    return approx(ratings(spark, data_dir))


def movie_rating_quantiles_approx(spark, data_dir):
    from marquee.operators.sketches import movie_rating_quantiles_approx as approx

    return approx(ratings(spark, data_dir))


def rating_quantiles_approx(spark, data_dir):
    from marquee.operators.sketches import rating_quantiles_approx as approx

    return approx(ratings(spark, data_dir))


def similar_movie_pairs(spark, data_dir):
    from marquee.operators.similarity import similar_movie_pairs as pairs

    return pairs(activity.latest_rating_per_pair(ratings(spark, data_dir)), 10)


def similar_movies_top_k(spark, data_dir):
    from marquee.operators.similarity import similar_movies_top_k as top_k

    return top_k(similar_movie_pairs(spark, data_dir), 5)


def held_out_mean_baseline(spark, data_dir):
    from marquee.operators.prediction import mean_baseline

    return mean_baseline(ratings(spark, data_dir))


def predict_held_out_ratings(spark, data_dir):
    from marquee.operators.prediction import predict_held_out

    return predict_held_out(ratings(spark, data_dir))


def recommend_movies_for_users(spark, data_dir):
    """Top 10 unrated catalogue movies for every user."""
    from marquee.operators.recommendation import recommend

    pairs = ratings(spark, data_dir).select("user_id", "movie_id").distinct()
    listed = pairs.join(movies(spark, data_dir).select("movie_id").distinct(), "movie_id", "left_semi")
    return recommend(saved(listed), pairs, 10)


def backtest_recommendations(spark, data_dir):
    """Recommendations from earlier ratings, marked where they name the movie rated last.

    Test users, hits and baseline hits are stored as table ``report`` of the job's folder.
    """
    from marquee.operators.recommendation import backtest

    found, report = backtest(activity.latest_rating_per_pair(ratings(spark, data_dir)))
    report.write.mode("overwrite").parquet(f"{job_folder(spark, 'backtest_recommendations', data_dir)}/report")
    return found


def audience_segments(spark, data_dir):
    from marquee.operators import audience

    sets = catalogue.genre_sets(movies(spark, data_dir))
    return audience.audience_segments(audience.genre_profiles(ratings(spark, data_dir), sets, 20), 8)


def movie_bundles(spark, data_dir):
    from marquee.operators.audience import movie_bundles as bundles

    return bundles(activity.latest_rating_per_pair(ratings(spark, data_dir)))


# --- run requests ---------------------------------------------------------------------


def validate_run_requests(spark, data_dir):
    from marquee.plans.requests import validate_requests

    return validate_requests(table(spark, data_dir, "run_requests"))


def run_request_outcomes(spark, data_dir):
    from marquee.plans.requests import request_outcomes

    return request_outcomes(table(spark, data_dir, "run_requests"), movies(spark, data_dir), ratings(spark, data_dir))


def top_movies_per_request(spark, data_dir):
    """Every valid request answered in one job; see plans.requests.

    Each answered request's rows are also written under its output path
    (relative to a job folder in the shared storage), and the status of every
    request is recorded there; the returned frame holds the ranked rows.
    """
    from marquee.plans.requests import answer_requests, publish_answers
    requests = table(spark, data_dir, "run_requests")
    m, r = movies(spark, data_dir), ratings(spark, data_dir)
    answers = answer_requests(requests, m, r)
    out = job_folder(spark, "top_movies_per_request", data_dir)
    return publish_answers(answers, requests, m, r, out)


# --- incremental and published tables ---------------------------------------------------


def ingest_rating_files(spark, data_dir):
    """Ingest every delivered rating file once; return the kept rows.

    State lives in the shared folder; a rerun finds every file in the ledger
    and adds nothing.
    """
    from marquee.plans.incremental import ingest_rating_files as ingest
    from marquee.plans.incremental import ingested_ratings
    store = job_folder(spark, "ingest_rating_files", data_dir)
    ingest(table(spark, data_dir, "rating_files"), store)
    return ingested_ratings(spark, store)


def upsert_movie_catalogue(spark, data_dir):
    from marquee.plans.incremental import current_catalogue, upsert_movie_files
    store = job_folder(spark, "upsert_movie_catalogue", data_dir)
    upsert_movie_files(table(spark, data_dir, "movie_files"), store)
    return current_catalogue(spark, store)


def merge_movie_stats(spark, data_dir):
    from marquee.plans.incremental import current_stats, merge_rating_batches
    store = job_folder(spark, "merge_movie_stats", data_dir)
    merge_rating_batches(ratings(spark, data_dir), store, year_index("ts"))
    return current_stats(spark, store).select("movie_id", "count", "rating_sum", "average")


def refresh_ranking_from_deliveries(spark, data_dir):
    """Take in all delivered files and return the ranking with each movie's place before the last file."""
    from marquee.plans.refresh import refresh_ranking

    store = job_folder(spark, "refresh_ranking_from_deliveries", data_dir)
    return refresh_ranking(table(spark, data_dir, "movie_files"), table(spark, data_dir, "rating_files"), store)


def gate_rating_deliveries(spark, data_dir):
    """Judge every delivered rating file; the clean ratings of those that pass are kept apart from the rest."""
    from marquee.plans.gate import gate_deliveries

    return gate_deliveries(table(spark, data_dir, "rating_files"), job_folder(spark, "gate_rating_deliveries", data_dir))


def publish_clean_ratings(spark, data_dir):
    from marquee.plans.incremental import publish_by_year
    path = job_folder(spark, "publish_clean_ratings", data_dir)
    return publish_by_year(ratings(spark, data_dir), path)


def file_load_report(spark, data_dir):
    from marquee.plans.files import file_load_report as report

    return report(table(spark, data_dir, "movie_files"), table(spark, data_dir, "rating_files"))


# --- streaming ------------------------------------------------------------------------------


def _stream_folder(spark, name, data_dir):
    return job_folder(spark, name, data_dir)


def _rating_stream(spark, data_dir):
    from marquee.streaming.ratings_stream import read_rating_stream

    # Every ratings file arriving in the folder: ratings.parquet, ratings-0001.parquet, ...
    return read_rating_stream(spark, f"{data_dir.rstrip('/')}/ratings*.parquet")


def movie_stats_streaming(spark, data_dir):
    """Stream the ratings table to completion, then read the keyed statistics."""
    from marquee.streaming import ratings_stream as rs

    out = _stream_folder(spark, "movie_stats_streaming", data_dir)
    rs.run_movie_stats(_rating_stream(spark, data_dir), out)
    return rs.read_movie_stats(spark, out)


def daily_movie_stats_streaming(spark, data_dir):
    from marquee.streaming import ratings_stream as rs

    out = _stream_folder(spark, "daily_movie_stats_streaming", data_dir)
    rs.run_daily_movie_stats(_rating_stream(spark, data_dir), out)
    return rs.read_daily_movie_stats(spark, out)


def top_movies_streaming(spark, data_dir):
    from marquee.streaming import ratings_stream as rs

    out = _stream_folder(spark, "top_movies_streaming", data_dir)
    rs.run_top_movies(_rating_stream(spark, data_dir), movies(spark, data_dir), out)
    return rs.read_top_movies(spark, out).select("title", "count", "average")


def validate_ratings_streaming(spark, data_dir):
    from marquee.streaming import ratings_stream as rs

    out = _stream_folder(spark, "validate_ratings_streaming", data_dir)
    rs.run_validation(_rating_stream(spark, data_dir), out)
    return rs.read_validated(spark, out, "valid")


def heavy_hitter_movies_approx(spark, data_dir):
    from marquee.streaming import ratings_stream as rs

    out = _stream_folder(spark, "heavy_hitter_movies_approx", data_dir)
    rs.run_heavy_hitters(_rating_stream(spark, data_dir), out)
    return rs.read_heavy_hitters(spark, out)


# --- sinks ------------------------------------------------------------------------------------


def _ranked_top_movies(spark, data_dir):
    from marquee.operators.ranking import rank_order, top_n, with_rank
    from marquee.plans.top_movies import ranked_candidates

    best = top_n(ranked_candidates(movies(spark, data_dir), ratings(spark, data_dir)), 10)
    return with_rank(best, rank_order(), "rank")


def sink_csv(spark, data_dir):
    """Write the flagship result to <out>/top_movies.csv and read it back."""
    from marquee.sources.sinks import read_result_csv, write_csv
    out = job_folder(spark, "sink_csv", data_dir)
    write_csv(_ranked_top_movies(spark, data_dir), f"{out}/top_movies.csv")
    return read_result_csv(spark, f"{out}/top_movies.csv")


def sink_jsonl(spark, data_dir):
    """Write the flagship result to <out>/top_movies.json and read it back."""
    from marquee.sources.sinks import read_result_jsonl, write_jsonl
    out = job_folder(spark, "sink_jsonl", data_dir)
    write_jsonl(_ranked_top_movies(spark, data_dir), f"{out}/top_movies.json")
    return read_result_jsonl(spark, f"{out}/top_movies.json")
