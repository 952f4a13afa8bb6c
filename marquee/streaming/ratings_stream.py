"""Streaming jobs over arriving ratings.

Every job reads ratings with the file source (each new Parquet file is new
input), keeps its progress in a checkpoint folder, and publishes through
``foreachBatch`` under the batch's number, so a restart after a stop neither
loses nor double-counts rows.  No job sets a watermark: late rows, however old,
still update their group, which means that what is kept grows with the number
of groups (movies, or movie-days), never with the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.time import day_number
from marquee.operators import validation as v
from marquee.operators.ranking import top_n, with_rank
from marquee.operators.sketches import misra_gries_merge
from marquee.plans.incremental import added, rating_sums
from marquee.sources.schemas import RATINGS
from marquee.storage import read_if_there
from marquee.streaming import keyed_log
from marquee.versions import Tables


def read_rating_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Raw ratings from Parquet files as they appear under ``path``.

    A micro-batch takes files of up to ``bytes_per_batch``, or a fixed number
    of them where ``files_per_batch`` is given.
    """
    reader = spark.readStream.schema(RATINGS)
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


# --- statistics per movie, and per movie and day -----------------------------------------


def _run_sums(raw: DataFrame, out: str, *key: str) -> None:
    """Keep the table ``sums`` of ``out`` current: one row for each key.

    Each micro-batch is summed up and added in one commit that carries the
    batch's number, so a batch that Spark repeats after a stop is not added
    twice.  The table is all the state there is.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        tables = Tables(batch.sparkSession, out)
        if tables.label is not None and int(tables.label) >= batch_id:
            return
        sums = rating_sums(batch, *key)
        with tables.change(label=str(batch_id)) as change:
            change.replace("sums", added(tables.current("sums", _sums_schema(key)), sums, key=key))

    clean = v.clean_ratings(raw).withColumn("day", day_number("ts"))
    _run(clean.writeStream.foreachBatch(publish), f"{out}/checkpoint")


def _sums_schema(key: tuple[str, ...]) -> str:
    return ", ".join([*(f"{name} bigint" for name in key), "count bigint", "rating_sum double"])


def _read_means(spark: SparkSession, out: str, *key: str) -> DataFrame:
    sums = Tables(spark, out).current("sums", _sums_schema(key))
    return sums.select(*key, "count", (F.col("rating_sum") / F.col("count")).alias("average"))


def run_movie_stats(raw: DataFrame, out: str) -> None:
    """Keep count and sum of valid ratings per movie current under ``out``."""
    _run_sums(raw, out, "movie_id")


def read_movie_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per movie: count and average."""
    return _read_means(spark, out, "movie_id")


def run_daily_movie_stats(raw: DataFrame, out: str) -> None:
    """As ``run_movie_stats``, per movie and UTC day of ts; late rows reach their old day."""
    _run_sums(raw, out, "movie_id", "day")


def read_daily_movie_stats(spark: SparkSession, out: str) -> DataFrame:
    """Per movie and day: count and average."""
    return _read_means(spark, out, "movie_id", "day")


# --- live flagship ranking ---------------------------------------------------------------

RANKING_SCHEMA = "rank int, title string, count bigint, average double"


def run_top_movies(
    raw: DataFrame,
    movies: DataFrame,
    out: str,
    min_rating: float = 3.0,
    min_count: int = 10,
    n: int = 10,
) -> None:
    """Republish the flagship top-N after every micro-batch.

    The stream keeps per-movie (count, sum) of ratings at or above
    ``min_rating`` in its state and emits the full statistics each batch
    (complete mode: one row per movie, not per rating).  Each batch joins
    them with the static catalogue and writes the ranking to
    ``out/ranking/_batch=<id>``; the latest batch is the published ranking.
    """
    rating = F.col("rating")
    stats = (
        v.clean_ratings(raw)
        .where((rating >= F.lit(float(min_rating))) & ~F.isnan(rating))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("rating").alias("rating_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = batch.where(F.col("count") >= F.lit(int(min_count))).select(
            "movie_id", "count", (F.col("rating_sum") / F.col("count")).alias("average")
        )
        joined = current.join(movies.select("movie_id", "title"), "movie_id")
        ranked = with_rank(top_n(joined, n)).select("rank", "title", "count", "average")
        keyed_log.write_batch(ranked.coalesce(1), batch_id, f"{out}/ranking")

    _run(stats.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/checkpoint")


def read_top_movies(spark: SparkSession, out: str) -> DataFrame:
    """The published ranking of the latest micro-batch, in rank order."""
    last = keyed_log.read_last_batch(spark, f"{out}/ranking", RANKING_SCHEMA)
    if last is None:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return last.orderBy("rank")


# --- validation with a quarantine ---------------------------------------------------------


def run_validation(raw: DataFrame, out: str) -> None:
    """Route each arriving row to ``out/valid`` or ``out/quarantine`` (with reason)."""
    v.check_rating_columns(raw)
    tagged = raw.withColumn("reason", v.rating_reason())

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            keyed_log.write_batch(
                batch.where(F.col("reason").isNull()).drop("reason"), batch_id, f"{out}/valid"
            )
            keyed_log.write_batch(
                batch.where(F.col("reason").isNotNull()), batch_id, f"{out}/quarantine"
            )
        finally:
            batch.unpersist()

    _run(tagged.writeStream.foreachBatch(publish), f"{out}/checkpoint")


def read_validated(spark: SparkSession, out: str, which: str = "valid") -> DataFrame:
    """All rows routed to ``valid`` or ``quarantine`` so far."""
    cols = ["user_id", "movie_id", "rating", "ts"] + (["reason"] if which == "quarantine" else [])
    rows = read_if_there(spark, f"{out}/{which}")
    if rows is not None:
        return rows.select(*cols)
    types = {"rating": "double", "reason": "string"}
    return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'bigint')}" for c in cols))


# --- heavy hitters in bounded memory ------------------------------------------------------

SUMMARY_SCHEMA = "movie_id bigint, est_count bigint"


def run_heavy_hitters(raw: DataFrame, out: str, counters: int = 2000) -> None:
    """Maintain a Misra-Gries summary of valid ratings per movie.

    After each micro-batch ``out/summary/_batch=<id>`` holds at most
    ``counters`` movie counters and the row total N.  A replayed batch
    starts again from the summary of the batch before it, so it rewrites the
    same result.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
        prev = keyed_log.read_last_batch(spark, f"{out}/summary", SUMMARY_SCHEMA, before=batch_id)
        if prev is None:
            prev_counts = spark.createDataFrame([], SUMMARY_SCHEMA)
            prev_total = 0
        else:
            prev = prev.cache()
            prev_counts = prev.where(F.col("movie_id").isNotNull()).select("movie_id", "est_count")
            prev_total = prev.where(F.col("movie_id").isNull()).first()["est_count"]
        total = prev_total + counts.agg(F.sum("est_count").alias("n")).first()["n"] if counts.take(1) else prev_total
        merged = misra_gries_merge(prev_counts, counts, counters)
        # The total travels as a row with a null movie id.
        total_row = spark.createDataFrame([(None, int(total))], SUMMARY_SCHEMA)
        keyed_log.write_batch(merged.unionByName(total_row).coalesce(1), batch_id, f"{out}/summary")

    _run(v.clean_ratings(raw).writeStream.foreachBatch(publish), f"{out}/checkpoint")


def read_heavy_hitters(spark: SparkSession, out: str, share: float = 0.01, slack: float = 0.001):
    """Movies whose estimated share of valid ratings reaches ``share - slack``.

    With 2000 counters the estimate is at most N/2001 below the truth and
    never above it, so every movie with a true share of at least ``share``
    is reported and none below ``share - slack``.
    """
    last = keyed_log.read_last_batch(spark, f"{out}/summary", SUMMARY_SCHEMA)
    if last is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    total = last.where(F.col("movie_id").isNull()).first()["est_count"]
    return last.where(
        F.col("movie_id").isNotNull()
        & (F.col("est_count") >= F.lit((share - slack) * total))
    ).select("movie_id", "est_count")
