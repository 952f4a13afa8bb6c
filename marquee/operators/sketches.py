"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import checkpoint

# HLL sketch size: 2**14 registers, about 0.8% relative standard error.  Small
# cardinalities are kept as an exact list of hashed coupons inside the sketch.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most count / accuracy.
QUANTILE_ACCURACY = 10000
# Quantiles reported for the whole rating distribution.
RATING_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def distinct_raters_approx(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per movie from a fixed-size HLL sketch per movie.

    Sketches are built per task and merged in the final aggregate, so memory
    per movie stays at one sketch however many ratings it draws.
    """
    return ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("est_users")
    )


def movie_rating_quantiles_approx(
    ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per movie: count, approximate median and 90th percentile of its ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (
        ratings.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("count"), q.alias("_q"))
        .select("movie_id", "count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def rating_quantiles_approx(
    ratings: DataFrame, qs=RATING_QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of all ratings: one (q, value) row per q."""
    values = ratings.agg(F.percentile_approx("rating", list(qs), accuracy).alias("_v"))
    return values.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
        ).alias("_p")
    ).select(F.col("_p.q").alias("q"), F.col("_p.value").alias("value"))


def misra_gries_merge(summary: DataFrame, batch_counts: DataFrame, k: int) -> DataFrame:
    """Merge exact per-movie batch counts into a Misra-Gries summary of ``k`` counters.

    Counters of equal keys add up; if more than ``k`` remain, the (k+1)-th
    largest counter is subtracted from all and non-positive ones dropped
    (mergeable summaries, Agarwal et al. 2012).  Estimates never exceed the
    true count and fall below it by at most N / (k + 1) after N items.
    The cut value is found with a distributed top-(k+1); only that one number
    reaches the driver.
    """
    merged = (
        summary.unionByName(batch_counts)
        .groupBy("movie_id")
        .agg(F.sum("est_count").cast("bigint").alias("est_count"))
    )
    merged = merged.transform(checkpoint)
    cut = (
        merged.orderBy(F.col("est_count").desc()).limit(k + 1).agg(
            F.count(F.lit(1)).alias("n"), F.min("est_count").alias("m")
        ).first()
    )
    if cut["n"] <= k:
        return merged
    return merged.select(
        "movie_id", (F.col("est_count") - F.lit(int(cut["m"]))).alias("est_count")
    ).where(F.col("est_count") > 0)
