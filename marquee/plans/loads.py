"""Validated loads that account for every row.

Beside the clean rows, a load stores the rejected rows with their reasons, the
total, valid and failed counts, and for ratings the number of valid rows per
rating value.  Missing or damaged input gives an empty load with the error text
and the failed count 2**63 - 1 instead of raising.  Any other failure, such as
lost executors or a full disk, says nothing about the input and is raised.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators import validation as v

#: Spark's error conditions for missing paths, folders without readable files and damaged files.
UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE")
#: Causes that can stop the reading of a sound file.
CONNECTION_ERRORS = ("java.net.", "org.apache.hadoop.net.", "org.apache.hadoop.ipc.")


def _is_unreadable(error: PySparkException | Py4JJavaError) -> bool:
    """Whether the input is missing or damaged, by the conditions of the error and its causes."""
    if isinstance(error, PySparkException) and (error.getCondition() or "").split(".")[0] in UNREADABLE:
        return True
    causes, cause = [], getattr(error, "java_exception", None)
    while cause is not None:
        causes.append(cause.toString())
        cause = cause.getCause()
    conditions = {found[1] for text in causes if (found := re.match(r"[\w.$]+: \[([A-Z_]+)", text))}
    return not conditions.isdisjoint(UNREADABLE) and not any(text.startswith(CONNECTION_ERRORS) for text in causes)


def unreadable(spark: SparkSession, error: Exception, raw: StructType, clean: StructType, source: str) -> v.ValidatedLoad:
    """The outcome of a load whose input cannot be read."""
    return v.ValidatedLoad(
        clean=spark.createDataFrame([], clean),
        rejected=spark.createDataFrame([], raw).withColumn("reason", F.lit(None).cast("string")),
        source=source,
        error=str(error).strip().splitlines()[0],
    )


def load(
    spark: SparkSession,
    read: Callable[[], DataFrame],
    validate: Callable[[DataFrame], v.ValidatedLoad],
    raw: StructType,
    clean: StructType,
    source: str,
) -> v.ValidatedLoad:
    """Read and validate; counting the rows also shows damage inside files."""
    try:
        loaded = validate(read())
        loaded.counts()
        return loaded
    except (PySparkException, Py4JJavaError) as error:
        if not _is_unreadable(error):
            raise
        return unreadable(spark, error, raw, clean, source)


def publish(loaded: v.ValidatedLoad, path: str) -> DataFrame:
    """Store a load under ``path`` and return its clean rows.

    Writes ``clean``, ``rejected``, ``counts`` (source, total, valid, failed,
    error) and, for ratings, ``histogram``.
    """
    spark = loaded.clean.sparkSession
    loaded.clean.write.mode("overwrite").parquet(f"{path}/clean")
    loaded.rejected.write.mode("overwrite").parquet(f"{path}/rejected")
    counts = spark.createDataFrame(
        [(loaded.source, *loaded.counts(), loaded.error)],
        "source string, total bigint, valid bigint, failed bigint, error string",
    )
    counts.write.mode("overwrite").parquet(f"{path}/counts")
    stored = spark.read.schema(loaded.clean.schema).parquet(f"{path}/clean")
    if "rating" in stored.columns:
        histogram = stored.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
        histogram.write.mode("overwrite").parquet(f"{path}/histogram")
    return stored
