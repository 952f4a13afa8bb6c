"""How far chance decides a ranking: the same ranking over users drawn again."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import chart_order, top_k_per_group, top_n, with_rank
from marquee.storage import gathered, saved

#: Rankings drawn; the standard error of a chance is then at most 0.011.
DRAWS = 2000
#: About how many raters, of one movie or of many, a task takes at once.
RATERS_PER_SLICE = 50_000
#: Raters whose draws are made together, few enough for the processor's cache.
ROWS_AT_ONCE = 50
#: Movies less likely than this to reach the first places of a draw are not drawn.
NEVER = 1e-9
#: Movies with more raters than this are left out where 8 standard errors keep them from the top.
MANY_RATERS = 1000


@cache
def _often_drawn() -> np.ndarray:
    """How often a user is drawn, for each value of 16 random bits (Poisson with mean 1)."""
    reached = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(10)])
    return np.searchsorted(reached, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def times_drawn(users: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each draw holds each user: a row per user, the same in every task.

    ``users`` are 64-bit hashes.  Mixed with the draw's number (the finaliser of
    SplitMix64), each gives random bits for four draws.
    """
    bits = users.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, draws // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    bits ^= bits >> np.uint64(31)
    return _often_drawn()[bits.view(np.uint16)]


def _within_reach(part: pd.DataFrame, min_count: int, floor: float) -> np.ndarray:
    """Rows of ``part``, in order of movies, whose movie may reach the average ``floor`` in some draw.

    For any a, b >= 0 a draw has ``min_count`` ratings and that average with a
    probability of at most exp(sum(exp(a * (s - floor * n) + b * n) - 1) - b * min_count),
    the sum being over the raters (Chernoff's bound).
    """
    begins = np.append(True, np.diff(part["movie_id"].to_numpy()) != 0)
    n = part["n"].to_numpy(dtype=float)
    above = part["s"].to_numpy(dtype=float) - floor * n
    least = np.zeros(begins.sum())
    with np.errstate(over="ignore"):
        for a in (1, 2, 3, 4.5, 6, 9):
            for b in (0, 0.3, 0.6, 1, 1.5, 2):
                bound = np.add.reduceat(np.expm1(a * above + b * n), np.flatnonzero(begins)) - b * min_count
                least = np.minimum(least, bound)
    return (least > math.log(NEVER))[np.cumsum(begins) - 1] | (part["slices"] > 1).to_numpy()


def _sums_by_movie(part: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each movie of ``part``, which is in order of movies, with its count and sum of ratings in every draw."""
    movie, user = part["movie_id"].to_numpy(), part["user"].to_numpy()
    n, s = part["n"].to_numpy(dtype=float), part["s"].to_numpy(dtype=float)
    count, total = np.zeros(DRAWS), np.zeros(DRAWS)
    for start in range(0, len(movie), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        times = times_drawn(user[rows]).astype(np.float64)
        movies = np.unique(movie[rows])
        own = movies[:, None] == movie[rows]
        counts, totals = (own * n[rows]) @ times, (own * s[rows]) @ times
        if start and movie[start - 1] == movie[start]:
            counts[0] += count
            totals[0] += total
        elif start:
            yield movie[start - 1], count, total
        yield from zip(movies[:-1], counts, totals)
        count, total = counts[-1], totals[-1]
    if len(movie):
        yield movie[-1], count, total


def _drawn_standings(raters: DataFrame, rows: int, min_count: int, least: np.ndarray | None = None) -> DataFrame:
    """Count and average of each movie in each draw: ``movie_id``, ``draw``, ``count``, ``average``.

    ``raters`` has about ``rows`` rows.  Many movies with few raters share a
    group; one with very many raters is summed in slices.  With ``least``, an
    average per draw, standings below it are dropped, in the task itself where
    it sees the whole movie.
    """

    def draw(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("movie_id")
        if least is not None:
            part = part[_within_reach(part, min_count, least.min())]
        sliced = set(part.loc[part["slices"] > 1, "movie_id"])
        found = []
        for movie, count, total in _sums_by_movie(part):
            keep = count > 0
            if movie not in sliced:
                keep = count >= min_count
                if least is not None:
                    keep &= total >= (least - 1e-8) * count
            draws = np.flatnonzero(keep)
            if len(draws):
                found.append((np.full(len(draws), movie), draws, count[draws].astype("int64"), total[draws]))
        columns = [np.concatenate(column) for column in zip(*found)] if found else [[]] * 4
        return pd.DataFrame(dict(zip(["movie_id", "draw", "n", "s"], columns)))

    groups = max(1, -(-rows // RATERS_PER_SLICE))
    slice_of = F.xxhash64("movie_id", F.pmod(F.xxhash64("user"), F.col("slices")))
    group = F.when(F.col("slices") > 1, slice_of).otherwise(F.pmod(F.xxhash64("movie_id"), F.lit(groups)))
    parts = gathered(raters.select("movie_id", "user", "n", "s", "slices", group.alias("group")), "group", rows)
    sums = parts.groupBy("group").applyInPandas(draw, "movie_id bigint, draw int, n bigint, s double")
    sums = sums.groupBy("movie_id", "draw").agg(F.sum("n").alias("count"), F.sum("s").alias("total"))
    return sums.where(F.col("count") >= min_count).select("movie_id", "draw", "count", (F.col("total") / F.col("count")).alias("average"))


def ranking_confidence(
    movies: DataFrame, ratings: DataFrame, min_rating: float = 3.0, min_count: int = 10, places: int = 10
) -> DataFrame:
    """The first movies of the ranking, each with its ``chance`` to be there again.

    The ranking is repeated for users drawn at random with replacement, as many
    as there are; a user drawn twice counts twice.  Users are drawn
    independently, so the size of a draw varies by about the square root of
    their number, which hardly moves an average.  The best movies of the real
    ranking are drawn first: the place at the cut-off among them is a floor
    that every movie has to reach in the same draw, so few others leave their task.
    """
    pairs = ratings.where(F.col("rating") >= F.lit(min_rating)).join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    raters = saved(
        pairs.groupBy("movie_id", F.xxhash64("user_id").alias("user")).agg(
            F.count(F.lit(1)).cast("double").alias("n"), F.sum("rating").alias("s")
        )
    )
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    average = F.sum("s") / F.sum("n")
    spread = F.sum(F.col("s") * F.col("s")) - 2 * average * F.sum(F.col("s") * F.col("n")) + average * average * F.sum(F.col("n") * F.col("n"))
    stats = saved(
        raters.groupBy("movie_id")
        .agg(
            F.sum("n").cast("bigint").alias("count"),
            average.alias("average"),
            (F.sqrt(F.greatest(spread, F.lit(0.0))) / F.sum("n")).alias("error"),
            F.count(F.lit(1)).alias("raters"),
        )
        .join(titles, "movie_id")
        .withColumn("slices", F.ceil(F.col("raters") / F.lit(RATERS_PER_SLICE)))
    )
    ranked = stats.where(F.col("count") >= min_count)
    leaders = saved(top_n(ranked, 5 * places, chart_order()))

    def standings(some: DataFrame, least: np.ndarray | None = None) -> DataFrame:
        rows = some.agg(F.sum("raters")).first()[0] or 0
        return _drawn_standings(raters.join(some.select("movie_id", "slices"), "movie_id"), rows, min_count, least)

    # One number per draw, whatever the size of the tables.
    cut = top_k_per_group(standings(leaders), ["draw"], [F.desc("average")], places)
    floors = cut.where(F.col("rank") == places).select("draw", "average").toPandas()
    least = np.zeros(DRAWS)
    least[floors["draw"]] = floors["average"]

    hopeless = (F.col("raters") > MANY_RATERS) & (F.col("average") + 8 * F.col("error") < F.lit(float(least.min())))
    again = standings(stats.where(~hopeless), least).join(stats.select("movie_id", "title"), "movie_id")
    kept = top_k_per_group(again, ["draw"], chart_order(), places).groupBy("movie_id").agg((F.count(F.lit(1)) / F.lit(DRAWS)).alias("chance"))
    first = with_rank(top_n(leaders, places, chart_order()), chart_order())
    return first.join(kept, "movie_id", "left").select(
        "rank", "movie_id", "title", "count", "average", F.coalesce("chance", F.lit(0.0)).alias("chance")
    )
