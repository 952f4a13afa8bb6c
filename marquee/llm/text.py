"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"
#: One whitespace character, and a run of anything else, as regular expressions.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: str) -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_results(docs: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Add the columns of ``results`` to the rows of ``docs`` with the same key.

    Columns of ``docs`` that carry a result's name are replaced.  Rows without
    a result get nulls.
    """
    added = [name for name in results.columns if name != key]
    return docs.drop(*added).join(results, key, "left")


def hashed_sample(rows: DataFrame, limit: int, *keys: str, count: int | None = None) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``keys``.

    A rerun chooses the same rows, and rows with equal keys count once.  Only
    about ``limit`` rows leave the reading tasks, however many there are.
    ``count`` may give the number of rows where it is known.
    """
    total = rows.count() if count is None else count
    bound = F.lit(int(min(1.0, limit / max(total, 1)) * (1 << 53)))
    marked = rows.withColumn("_mark", F.xxhash64(*keys))
    chosen = marked.where(F.shiftrightunsigned("_mark", 11) < bound).dropDuplicates(["_mark"])
    return chosen.orderBy("_mark").limit(limit).drop("_mark")
