"""Exact duplicates through an extendible-hash index on shared files.

The index has one entry per distinct text.  An entry's place follows from the
leading bits of the text's 64-bit key: a directory of ``2**depth`` slots maps
these bits to buckets, and doubles until no bucket holds more than its
capacity of keys.  A bucket whose keys fit at a smaller depth is shared by all
slots below it, so each bucket is a key range.

Every text is sent to its bucket, compared there byte by byte with the texts of
the same key, and counted; different texts with one key become entries of a
chain.  A document then looks itself up in its bucket.  Copies are combined in
the reading tasks before the shuffle, so a text that fills a third of all rows
costs each reading task one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import SPACE, whole_text
from marquee.storage import saved

#: Entries that a bucket holds before it splits.
BUCKET_CAPACITY = 4096


def normalised(column: str) -> Column:
    """The text with each run of whitespace replaced by one space."""
    return F.regexp_replace(whole_text(column), f"{SPACE}+", " ")


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of the key."""
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = BUCKET_CAPACITY) -> tuple[int, DataFrame]:
    """The depth of the smallest directory in which every bucket fits, and its slots.

    ``keys`` are distinct.  Each ``slot`` (leading bits at that depth) has its
    ``bucket`` (``local depth:leading bits``).  The first depth tried is the
    one at which buckets are half full on average; it grows only where keys
    crowd together.
    """
    depth = max(0, math.ceil(math.log2(max(2 * keys.count() / capacity, 1))))
    while True:
        slots = saved(keys.groupBy(_slot(depth).alias("slot")).agg(F.count(F.lit(1)).alias("entries")))
        if depth == 63 or slots.where(F.col("entries") > capacity).isEmpty():
            break
        depth += 1
    # Each slot's range at every smaller depth; the widest one that fits is its bucket.
    ranges = slots.withColumn("local", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "range", F.expr(f"shiftrightunsigned(slot, {depth} - local)")
    )
    fits = ranges.groupBy("local", "range").agg(F.sum("entries").alias("held")).where((F.col("held") <= capacity) | (F.col("local") == depth))
    widest = ranges.join(fits, ["local", "range"]).groupBy("slot").agg(F.min(F.struct("local", "range")).alias("at"))
    return depth, saved(widest.select("slot", F.concat_ws(":", "at.local", "at.range").alias("bucket")))


def in_buckets(rows: DataFrame, depth: int, slots: DataFrame) -> DataFrame:
    """Rows with the ``bucket`` that the directory has for their ``key``."""
    return rows.withColumn("slot", _slot(depth)).join(slots, "slot").drop("slot")


def build_index(rows: DataFrame, depth: int, slots: DataFrame) -> DataFrame:
    """One entry per distinct ``body`` of ``rows`` (id, key, body), stored bucket by bucket.

    Columns: ``bucket``, ``key``, ``chain`` (position among texts with the same
    key), ``text_sha256``, ``keep_id`` (smallest id) and ``group_size``.
    """
    entries = (
        in_buckets(rows, depth, slots)
        .groupBy("bucket", "key", "body")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    columns = ["bucket", "key", "chain", "text_sha256", "keep_id", "group_size"]
    return saved(entries.repartition("bucket").withColumn("chain", chain).select(*columns))


def find_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    key: Callable[[Column], Column] = F.xxhash64,
    capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after each run of whitespace becomes one
    space; null counts as empty.  The row with the smallest id stays.  Rows
    that repeat an id and its text cannot be told apart and share the verdict;
    a null id is only kept when no equal text has an id.  Texts may be of any
    length.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised(text_col).alias("body"))
    texts = texts.withColumn("key", key(F.col("body")))
    rows = saved(texts.select("id", "key", F.sha2("body", 256).alias("text_sha256")))
    depth, slots = directory(rows.select("key").distinct(), capacity)
    index = build_index(texts, depth, slots)
    return in_buckets(rows, depth, slots).join(index, ["bucket", "key", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
