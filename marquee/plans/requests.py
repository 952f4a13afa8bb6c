"""Top-N run requests: parameter checks and answering many requests at once.

``answer_requests`` ranks movies for every valid request in one job instead of
one job per request.  Ratings are folded once into a per-(movie, rating value)
histogram.  Thresholds that select the same ratings share a band; each histogram
row is credited to every band it counts for and summed per (movie, band).
Requests then meet these statistics by equality of their band: no theta or cross
join, and no per-request scan of the ratings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import number_text
from marquee.operators.ranking import rank_order, top_k_per_group
from marquee.storage import saved

# Messages of the parameter checks, in the order they are reported.
MOVIES_PATH_REQUIRED = "Movies path is required"
RATINGS_PATH_REQUIRED = "Ratings path is required"
MIN_RATING_RANGE = "minRating must be between 0.0 and 5.0"
MIN_COUNT_RANGE = "minCount must be >= 1"
TOP_N_RANGE = "topN must be >= 1"
OUTPUT_PATH_REQUIRED = "Output path is required"
ERROR_PREFIX = "Configuration errors: "


def _missing(c: Column) -> Column:
    # A path of spaces only is not empty.
    return c.isNull() | (c == F.lit(""))


def parameter_checks() -> list[tuple[Column, str]]:
    """(fails when, message) for each parameter, in reporting order.

    NaN min_rating is neither below 0 nor above 5, so it passes (and then no
    rating reaches it).
    """
    mr = F.col("min_rating")
    return [
        (_missing(F.col("movies_path")), MOVIES_PATH_REQUIRED),
        (_missing(F.col("ratings_path")), RATINGS_PATH_REQUIRED),
        (mr.isNull() | (~F.isnan(mr) & ((mr < 0.0) | (mr > 5.0))), MIN_RATING_RANGE),
        (F.col("min_count").isNull() | (F.col("min_count") < 1), MIN_COUNT_RANGE),
        (F.col("top_n").isNull() | (F.col("top_n") < 1), TOP_N_RANGE),
        (_missing(F.col("output_path")), OUTPUT_PATH_REQUIRED),
    ]


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct request_id: request_id, valid, message.

    Every violation is reported together, in check order.  Copies of a
    request are identical, so any one represents it.
    """
    checks = parameter_checks()
    failures = F.array_compact(
        F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks])
    )
    one = requests.dropDuplicates(["request_id"])
    return one.select(
        "request_id",
        (F.size(failures) == 0).alias("valid"),
        F.when(
            F.size(failures) > 0,
            F.concat(F.lit(ERROR_PREFIX), F.array_join(failures, ", ")),
        ).alias("message"),
    )


def check_parameters(
    movies_path: str | None,
    ratings_path: str | None,
    output_path: str | None,
    min_rating: float | None,
    min_count: int | None,
    top_n: int | None,
) -> list[str]:
    """The same checks for one run's arguments; returns the failing messages."""
    errors = []
    if not movies_path:
        errors.append(MOVIES_PATH_REQUIRED)
    if not ratings_path:
        errors.append(RATINGS_PATH_REQUIRED)
    if min_rating is None or (not math.isnan(min_rating) and not 0.0 <= min_rating <= 5.0):
        errors.append(MIN_RATING_RANGE)
    if min_count is None or min_count < 1:
        errors.append(MIN_COUNT_RANGE)
    if top_n is None or top_n < 1:
        errors.append(TOP_N_RANGE)
    if not output_path:
        errors.append(OUTPUT_PATH_REQUIRED)
    return errors


# Salts per threshold, spreading each threshold's statistics over many tasks.
REQUEST_SALTS = 64


def _bands(thresholds: DataFrame, values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number the distinct selections that thresholds make among rating values.

    A threshold selects the same ratings as the smallest rating value at or
    above it.  Returns the band of each threshold (``min_rating``, ``band``;
    none where no rating reaches it) and of each value (``rating``,
    ``highest``: it counts for the bands 1 to ``highest``).  The windows see
    distinct values only.
    """
    marks = (
        thresholds.select(F.col("min_rating").alias("value"), F.lit(1).alias("asked"), F.lit(None).cast("double").alias("rated"))
        .unionByName(values.select(F.col("rating").alias("value"), F.lit(0).alias("asked"), F.col("rating").alias("rated")))
        .groupBy("value")
        .agg(F.max("asked").alias("asked"), F.max("rated").alias("rated"))
        .withColumn("level", F.min("rated").over(Window.orderBy(F.desc("value"))))
        .where("level is not null")
    )
    levels = marks.groupBy("level").agg(F.max("asked").alias("asked"))
    levels = levels.select("level", F.sum("asked").over(Window.orderBy("level")).cast("int").alias("band"))
    asked = marks.where("asked = 1").join(levels, "level").select(F.col("value").alias("min_rating"), "band")
    return asked, levels.select(F.col("level").alias("rating"), F.col("band").alias("highest"))


def _wanted_statistics(requests: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid requests with the band of their threshold, and each movie's statistics per band.

    Requests whose threshold no rating reaches are left out.
    """
    checked = validate_requests(requests).where("valid").select("request_id")
    valid = (
        requests.dropDuplicates(["request_id"])
        .join(checked, "request_id", "left_semi")
        .where(~F.isnan("min_rating"))
        .select("request_id", "min_rating", "min_count", "top_n")
    )
    hist = saved(
        ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    )
    asked, values = _bands(valid.select("min_rating").distinct(), hist.select("rating").distinct())
    wanted = saved(valid.join(asked, "min_rating").select("request_id", "band", "min_count", "top_n"))
    per_band = (
        hist.join(values, "rating")
        .where("highest > 0")
        .select("movie_id", F.explode(F.sequence(F.lit(1), F.col("highest"))).alias("band"), "n", "s")
        .groupBy("movie_id", "band")
        .agg(F.sum("n").cast("bigint").alias("count"), F.sum("s").alias("_s"))
        .select("movie_id", "band", "count", (F.col("_s") / F.col("count")).alias("average"))
    )
    return wanted, per_band


def answer_requests(
    requests: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    salts: int = REQUEST_SALTS,
) -> DataFrame:
    """Ranked rows of every valid request: request_id, rank, title, count, average.

    ``requests`` holds raw request rows; ``movies`` and ``ratings`` are clean.
    Movies are ranked once for each distinct selection of ratings and
    ``min_count``, as far as the largest ``top_n`` asked for, and requests
    are joined to these short lists.  Each selection's statistics are spread
    over ``salts`` keys, which are ranked on their own first, so no task sees
    all movies of a selection, however many are asked for.
    """
    wanted, per_band = _wanted_statistics(requests, ratings)
    per_band = per_band.withColumn("_salt", F.pmod(F.xxhash64("movie_id"), F.lit(int(salts))).cast("int"))
    lists = (
        wanted.select("band", "min_count")
        .distinct()
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(int(salts) - 1))))
    )
    ranked = (
        per_band.join(lists, ["band", "_salt"])
        .where(F.col("count") >= F.col("min_count"))
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    longest = wanted.agg(F.max("top_n")).first()[0] or 0
    for group in (["band", "min_count", "_salt"], ["band", "min_count"]):
        ranked = top_k_per_group(ranked, group, rank_order(), longest, "rank")
    return (
        wanted.join(ranked, ["band", "min_count"])
        .where(F.col("rank") <= F.col("top_n"))
        .select("request_id", "rank", "title", "count", "average")
    )


def request_outcomes(requests: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """How each distinct request ends, and the row counts behind it.

    ``message`` names the failed parameter checks, else the first stage that
    leaves no rows, else where the results go; ``completed`` is true for the
    last.  ``filtered_ratings`` counts ratings that reach the threshold,
    ``qualifying`` the movies ranked and ``returned`` those among the first
    ``top_n``; all three are null for invalid requests.
    """
    wanted, per_band = _wanted_statistics(requests, ratings)
    listings = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("listings"))
    reached = per_band.groupBy("band").agg(F.sum("count").alias("filtered_ratings"))
    qualifying = (
        per_band.join(wanted.select("band", "min_count").distinct(), "band")
        .where(F.col("count") >= F.col("min_count"))
        .join(listings, "movie_id")
        .groupBy("band", "min_count")
        .agg(F.sum("listings").alias("qualifying"))
    )
    counts = wanted.join(reached, "band").join(qualifying, ["band", "min_count"], "left")
    given = requests.dropDuplicates(["request_id"]).select("request_id", "min_rating", "min_count", "top_n", "output_path")
    number = lambda name: F.when(F.col("valid"), F.coalesce(name, F.lit(0)))
    counted = (
        validate_requests(requests)
        .join(given, "request_id")
        .join(counts.select("request_id", "filtered_ratings", "qualifying"), "request_id", "left")
        .withColumns({name: number(name) for name in ("filtered_ratings", "qualifying")})
        .withColumn("returned", F.least("qualifying", F.col("top_n").cast("long")))
    )
    stop = " - pipeline cannot continue"
    stages = [
        (~F.col("valid"), F.col("message")),
        (F.lit(movies.isEmpty()), F.lit(f"{NO_VALID_MOVIES}{stop}")),
        (F.lit(ratings.isEmpty()), F.lit(f"{NO_VALID_RATINGS}{stop}")),
        (F.col("filtered_ratings") == 0, F.concat(F.lit("No ratings >= "), number_text("min_rating"), F.lit(f" found{stop}"))),
        (
            F.col("returned") == 0,
            F.concat(F.lit(f"{NO_MOVIES_MEET_CRITERIA} (minCount >= "), "min_count", F.lit(") - try lower minCount")),
        ),
    ]
    stopped = F.coalesce(*(F.when(ends, message) for ends, message in stages))
    done = F.concat(F.lit("Pipeline completed successfully. Results written to: "), "output_path")
    return counted.select(
        "request_id",
        stopped.isNull().alias("completed"),
        F.coalesce(stopped, done).alias("message"),
        "filtered_ratings",
        "qualifying",
        F.when(F.col("valid"), F.col("returned")).alias("returned"),
    )


# Stage messages of an empty answer, in the order the stages run.
NO_VALID_MOVIES = "No valid movies loaded"
NO_VALID_RATINGS = "No valid ratings loaded"
NO_MOVIES_MEET_CRITERIA = "No movies meet criteria"


def _target(path: str, root: str, allowed: Sequence[str]) -> str | None:
    """The folder that ``path`` names, or None where it must not be written.

    Relative paths lie under ``root``; absolute paths and URLs must lie under
    one of the ``allowed`` folders.  Components starting with '.' or '_' (which
    include '..' and the job's own ``_state`` folder) are refused.
    """
    if path.startswith("/") or "://" in path:
        root = next((a.rstrip("/") for a in allowed if path.startswith(a.rstrip("/") + "/")), None)
        if root is None:
            return None
        path = path[len(root) :]
    parts = [p for p in path.split("/") if p]
    if not parts or any(p.startswith((".", "_")) for p in parts):
        return None
    return f"{root}/{'/'.join(parts)}"


def request_status(
    requests: DataFrame, answers: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per distinct request: request_id, output_path, status, message.

    status is 'answered', 'invalid' (message: the parameter check report) or
    'empty' (message: the first empty stage, as a single run reports it:
    no valid movies, no valid ratings, no rating at or above min_rating --
    which includes a NaN min_rating -- or no movie meeting the criteria).

    The stage of an empty request follows from whether there is any movie and
    from the highest rating, which are looked up only when some valid request
    came back empty.
    """
    checked = validate_requests(requests)
    params = requests.dropDuplicates(["request_id"]).select("request_id", "output_path", "min_rating")
    answered = answers.select("request_id").distinct().withColumn("_answered", F.lit(True))
    base = checked.join(params, "request_id").join(answered, "request_id", "left")
    empty = F.col("valid") & F.col("_answered").isNull()
    reason = F.lit(None).cast("string")
    if not base.where(empty).isEmpty():
        highest = ratings.agg(F.max("rating")).first()[0]
        if movies.isEmpty():
            reason = F.lit(NO_VALID_MOVIES)
        elif highest is None:
            reason = F.lit(NO_VALID_RATINGS)
        else:
            # NaN counts as higher than any number.
            unreached = F.concat(F.lit("No ratings >= "), F.col("min_rating").cast("string"), F.lit(" found"))
            reason = F.when(F.col("min_rating") > highest, unreached).otherwise(NO_MOVIES_MEET_CRITERIA)
    return base.select(
        "request_id",
        "output_path",
        F.when(~F.col("valid"), "invalid").when(empty, "empty").otherwise("answered").alias("status"),
        F.when(~F.col("valid"), F.col("message")).when(empty, reason).alias("message"),
    )


def publish_answers(
    answers: DataFrame,
    requests: DataFrame,
    movies: DataFrame,
    ratings: DataFrame,
    output_root: str,
    parallel_writes: int = 8,
    allowed_roots: Sequence[str] = (),
) -> DataFrame:
    """Write all answers, each answered request's files and every request's status.

    All ranked rows go once to ``<output_root>/_state/answers`` (Parquet),
    which the later steps read instead of recomputing the ranking.  Rows of request
    ``r`` then go to ``<output_root>/<output_path>/top_movies.csv`` (one headed
    CSV file in rank order) and ``.../top_movies.json`` (JSON Lines),
    replacing earlier output there.  An absolute path or URL is written if it
    lies under one of ``allowed_roots``.  A path outside these folders, or with a
    component starting with '.' or '_', is not written and its request is
    recorded as 'refused'; so are all but the smallest request id where several
    name the same folder.  The status of every request (see
    ``request_status``) goes to ``<output_root>/_state/request_status``; the
    stored answers are returned.

    Each request is one small write of at most top_n rows; the writes are
    submitted from a few threads so they overlap.  Only request ids and
    output paths reach the driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    from marquee.sources.sinks import write_csv, write_jsonl

    spark = answers.sparkSession
    root = output_root.rstrip("/")
    state = f"{root}/_state"
    answers.write.mode("overwrite").parquet(f"{state}/answers")
    stored = spark.read.parquet(f"{state}/answers")
    status = request_status(requests, stored, movies, ratings)
    targets = status.where(F.col("status") == "answered").select("request_id", "output_path").collect()
    folders, refused = {}, []
    for request, path in sorted(targets):
        folder = _target(path, root, allowed_roots)
        if folder is None:
            refused.append((request, "Output path is outside the output folder"))
        elif folder in folders:
            refused.append((request, f"Output path is taken by request {folders[folder]}"))
        else:
            folders[folder] = request

    def write(folder: str) -> None:
        rows = stored.where(F.col("request_id") == F.lit(folders[folder]))
        write_csv(rows, f"{folder}/top_movies.csv")
        write_jsonl(rows, f"{folder}/top_movies.json")

    # The answers are a few rows per request: held in memory while the
    # per-request writes read them, then released.
    stored.persist()
    try:
        with ThreadPoolExecutor(max_workers=max(1, int(parallel_writes))) as pool:
            list(pool.map(write, folders))
    finally:
        stored.unpersist()

    reasons = spark.createDataFrame(refused, "request_id bigint, _refused string")
    recorded = status.join(reasons, "request_id", "left").select(
        "request_id",
        "output_path",
        F.when(F.col("_refused").isNotNull(), "refused").otherwise(F.col("status")).alias("status"),
        F.coalesce("_refused", "message").alias("message"),
    )
    recorded.write.mode("overwrite").parquet(f"{state}/request_status")
    return stored
