"""A gate for delivered rating files: unusual ones are held back."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.incremental import RATING_ROWS, take_in_ratings
from marquee.versions import Tables

VERDICTS = "file string, ratings bigint, compared bigint, distance double, accepted boolean"
SPREAD = "rating double, count bigint"
#: With fewer ratings in the file, or accepted before it, there is too little to judge by.
LEAST_RATINGS = 100
LEAST_COMPARED = 1000
MOST_DISTANCE = 0.1


def _distance(ours: dict[float, int], theirs: dict[float, int]) -> float:
    """The greatest difference between the shares of ratings up to any value."""
    values = sorted({*ours, *theirs})
    shares = [np.cumsum([counts.get(value, 0) for value in values]) / sum(counts.values()) for counts in (ours, theirs)]
    return float(np.abs(shares[0] - shares[1]).max())


def _judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge files one after the other; rows come by file, first those accepted before (no file)."""
    accepted: dict[float, int] = {}
    file, spread = None, {}

    def verdict() -> tuple | None:
        if file is None:
            accepted.update(spread)
            return None
        ratings, compared, distance = sum(spread.values()), sum(accepted.values()), None
        if ratings >= LEAST_RATINGS and compared >= LEAST_COMPARED:
            distance = _distance(spread, accepted)
        passes = distance is None or round(distance, 9) <= MOST_DISTANCE
        if passes:
            for value, count in spread.items():
                accepted[value] = accepted.get(value, 0) + count
        return file, ratings, compared, distance, passes

    verdicts = []
    for batch in batches:
        for name, rating, count in batch[["file", "rating", "count"]].itertuples(index=False):
            if name != file:
                verdicts.append(verdict())
                file, spread = name, {}
            spread[rating] = count
    verdicts.append(verdict())
    columns = [column.split()[0] for column in VERDICTS.split(", ")]
    yield pd.DataFrame([row for row in verdicts if row], columns=columns).astype({"distance": "float64"})


def gate_deliveries(lines: DataFrame, store: str) -> DataFrame:
    """Judge rating files not seen before, in the order of their names; return all verdicts.

    A file passes when its ratings are spread like those of the files accepted
    before it.  Its clean ratings then go to the table that
    ``accepted_ratings`` reads, else to that of ``held_ratings``.  Rows,
    verdicts and the spread to compare with change in one commit, so each file
    is judged once wherever a run stops.  The judging itself needs one row for
    each file and rating value, and goes through them in order.
    """
    tables = Tables(lines.sparkSession, store)
    with tables.change() as change:
        kept = take_in_ratings(tables, change, lines)
        if kept is not None:
            spread = tables.current("spread", SPREAD)
            new = kept.groupBy("file", "rating").agg(F.count(F.lit(1)).alias("count"))
            known = spread.select(F.lit(None).cast("string").alias("file"), "rating", "count")
            in_order = known.unionByName(new).repartition(1).sortWithinPartitions("file", "rating")
            verdicts = change.append("verdicts", in_order.mapInPandas(_judged, VERDICTS))
            passed = verdicts.where("accepted").select("file")
            rows = kept.select("user_id", "movie_id", "rating", "ts", "file")
            accepted = change.append("accepted", rows.join(passed, "file", "left_semi"))
            change.append("held", rows.join(passed, "file", "left_anti"))
            more = accepted.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
            change.replace("spread", spread.unionByName(more).groupBy("rating").agg(F.sum("count").alias("count")))
    return tables.log("verdicts", VERDICTS)


def accepted_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Clean ratings of all files that passed."""
    return Tables(spark, store).log("accepted", RATING_ROWS)


def held_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Clean ratings of all files held back."""
    return Tables(spark, store).log("held", RATING_ROWS)
