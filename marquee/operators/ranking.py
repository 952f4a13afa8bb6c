"""Ranking: sort order, top-N, positions and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.storage import checkpoint


def rank_order() -> tuple[Column, ...]:
    """Average descending, then title by code point, then movie id.

    Spark compares strings as UTF-8 bytes, which is code-point order
    ('B' < 'Z' < 'a' < 'É'); movie id is the stable last key.
    """
    return (F.col("average").desc(), F.col("title").asc(), F.col("movie_id").asc())


def chart_order() -> tuple[Column, ...]:
    """Ranking order in which averages that agree to 9 decimals are ties."""
    return (F.round("average", 9).desc(), F.col("title").asc(), F.col("movie_id").asc())


def top_n(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``; ties at the cut-off are not extended.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own best ``n`` rows and only those meet in the final merge.
    """
    return df.orderBy(*(order or rank_order())).limit(int(n))


def with_rank(
    small: DataFrame, order: Sequence[Column] | None = None, name: str = "rank"
) -> DataFrame:
    """Add 1-based consecutive ranks to an already bounded frame (e.g. a top-N).

    The window has no partition key, so it must only see a bounded number of
    rows; call it after ``top_n``.
    """
    w = Window.orderBy(*(order or rank_order()))
    return small.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group with ranks 1..k.

    A row_number window filtered by a constant is planned with a partial
    WindowGroupLimit before the shuffle, so each task sends at most ``k`` rows
    per group and a hot group never gathers all its rows in one task.  Spark
    inserts that partial limit for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(name, F.row_number().over(w))
        .where(F.col(name) <= F.lit(int(k)))
        .withColumn(name, F.col(name).cast("int"))
    )


def global_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add the 1-based position of every row in a total sort order.

    Distributed: a range-partitioned sort puts each partition's rows in key
    order and the partitions themselves in key order.  Inside a partition
    ``monotonically_increasing_id`` numbers rows in that order; a per-partition
    row count (one small row per partition, so its size is bounded by the
    partition count, not the data) gives each partition its offset.  No row
    passes through the driver or a single task.
    """
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    tagged = tagged.transform(checkpoint)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
