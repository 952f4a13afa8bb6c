"""Writers for ranked results: one headed CSV file and one JSON Lines file.

Top-N results are small (bounded by N), so each is written by one task as a
single part file in rank order.  Spark's overwrite mode replaces the earlier
output folder, and a failed write raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.line_tables import CSV_OPTIONS

RESULT_DDL = "title string, count bigint, average double"


RESULT_COLUMNS = ("title", "count", "average")


def _one_ordered_part(ranked: DataFrame, rank: str, columns) -> DataFrame:
    # A bounded result: one partition, sorted by rank inside it, then the
    # output columns (a projection keeps the order).
    return ranked.coalesce(1).sortWithinPartitions(rank).select(*columns)


def write_csv(
    ranked: DataFrame, path: str, rank: str = "rank", columns=RESULT_COLUMNS
) -> None:
    """Replace ``path`` with one headed CSV part file in ``rank`` order."""
    (
        _one_ordered_part(ranked, rank, columns)
        .write.mode("overwrite")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("header", "true")
        .csv(path)
    )


def write_jsonl(
    ranked: DataFrame, path: str, rank: str = "rank", columns=RESULT_COLUMNS
) -> None:
    """Replace ``path`` with one JSON Lines part file in ``rank`` order."""
    _one_ordered_part(ranked, rank, columns).write.mode("overwrite").json(path)


def read_result_csv(spark: SparkSession, path: str, ddl: str = RESULT_DDL) -> DataFrame:
    """Read a written result back using its header."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    return spark.read.options(**opts).option("header", "true").schema(ddl).csv(path)


def read_result_jsonl(spark: SparkSession, path: str, ddl: str = RESULT_DDL) -> DataFrame:
    """Read a written JSON Lines result back."""
    return spark.read.schema(ddl).json(path)
