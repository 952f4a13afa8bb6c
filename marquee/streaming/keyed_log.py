"""Output of micro-batches in numbered folders.

Each micro-batch writes its rows into ``<path>/_batch=<id>``, overwriting that
folder whole.  A micro-batch that Spark replays after a failure therefore
rewrites the same folder with the same rows: nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.storage import read_if_there


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Replace the folder of micro-batch ``batch_id`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{path}/_batch={int(batch_id)}")


def read_last_batch(spark: SparkSession, path: str, schema: str, before: int | None = None):
    """All rows of the highest batch (below ``before`` if given), or None."""
    log = read_if_there(spark, path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("_batch") < F.lit(int(before)))
    top = log.agg(F.max("_batch").alias("b")).first()["b"]
    if top is None:
        return None
    return log.where(F.col("_batch") == F.lit(top)).drop("_batch")
