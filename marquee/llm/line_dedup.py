"""Drop lines that many documents repeat, through a minimal perfect hash.

Lines are compared by the 64-bit hash of their key: the line without
whitespace at both ends, A-Z in lower case.  The hashes of repeated lines are
dealt into shards.  In each shard a minimal perfect hash gives every line a
position without storing the lines, and two arrays at these positions hold the
line's full hash as fingerprint and the one document that keeps it.

Documents send their line hashes to the shards and probe the arrays there; only
the positions of lines to drop come back.  A shard that receives many lines,
such as the one of a line found in a third of all documents, is copied to as
many groups as its load needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.text import WHITESPACE, lower_ascii, whole_text, with_results
from marquee.storage import saved

LEAST_LENGTH = 20
LEAST_DOCS = 3
#: Lines indexed by one shard, and lines that probe one copy of it.
SHARD_LINES = 1 << 16
PROBE_LINES = 1 << 17


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash of each hash for each level."""
    x = hashes + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Positions 0 to n-1 for n distinct 64-bit hashes.

    Level by level, the hashes left are thrown into a bit array of twice their
    number.  Those that land alone set their bit, and the rest go on to the
    next level.  A hash's position is the number of bits set before its own.
    """

    def __init__(self, hashes: np.ndarray):
        levels, left = [], hashes
        while len(left):
            slots = _mixed(left, len(levels)) % np.uint64(2 * len(left))
            alone = np.bincount(slots.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        self.sizes = [len(bits) for bits in levels]
        self.bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        self.ranks = np.cumsum(self.bits) - self.bits

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's position; -1 or any position for hashes not indexed."""
        found, open_, offset = np.full(len(hashes), -1, dtype=np.int64), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            slots = (_mixed(hashes[open_], level) % np.uint64(size)).astype(np.int64) + offset
            hit = self.bits[slots]
            found[open_[hit]] = self.ranks[slots[hit]]
            open_, offset = open_[~hit], offset + size
        return found


def _probe(lines: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
    """The lines that the shard indexes and another document keeps."""
    if not len(shard) or not len(lines):
        return pd.DataFrame({"id": pd.Series(dtype="int64"), "line_no": pd.Series(dtype="int32")})
    known = shard["hash"].to_numpy().view(np.uint64)
    index = PerfectHash(known)
    at = index.positions(known)
    fingerprints, keepers = np.empty_like(known), np.empty(len(known), dtype=np.int64)
    fingerprints[at], keepers[at] = known, shard["keeper"].to_numpy()
    hashes = lines["hash"].to_numpy().view(np.uint64)
    at = index.positions(hashes)
    drop = (at >= 0) & (fingerprints[at] == hashes) & (keepers[at] != lines["id"].to_numpy())
    return lines.loc[drop, ["id", "line_no"]]


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text, numbers):
        if numbers is None:
            return text
        gone = set(numbers)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(*pair) for pair in zip(texts, dropped)], dtype=object)


def repeated_lines(lines: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Hashes of lines in at least ``least_docs`` documents, and their last document."""
    found_in = lines.groupBy("hash").agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
    return found_in.where(F.col("docs") >= least_docs).select("hash", "keeper")


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_length: int = LEAST_LENGTH,
    least_docs: int = LEAST_DOCS,
    shard_lines: int = SHARD_LINES,
    probe_lines: int = PROBE_LINES,
) -> DataFrame:
    """The documents without lines that other documents repeat.

    Lines whose key has at least ``least_length`` characters and occurs in at
    least ``least_docs`` documents stay only in the document with the largest
    id among them, there as often as they occur.  Adds ``n_lines`` (before) and
    ``n_dropped``.  A null or empty text is one empty line; null comes back as
    an empty text.  Rows without an id keep all their lines, and rows that
    repeat an id count as one document.
    """
    key = lower_ascii(F.btrim(F.col("line"), F.lit(WHITESPACE)))
    lines = saved(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), F.posexplode(F.split(whole_text(text_col), "\n")).alias("line_no", "line"))
        .select("id", "line_no", key.alias("key"))
        .where(F.length("key") >= least_length)
        .select("id", "line_no", F.xxhash64("key").alias("hash"))
    )
    repeated = saved(repeated_lines(lines, least_docs))
    shards = max(1, -(-repeated.count() // shard_lines))
    shard = F.pmod("hash", F.lit(shards)).alias("shard")
    load = saved(
        lines.groupBy(shard).agg(F.ceil(F.count(F.lit(1)) / F.lit(probe_lines)).alias("copies"))
    )
    probes = lines.select("*", shard).join(load, "shard").withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
    arrays = repeated.select("*", shard).join(load, "shard").select(
        "shard", "hash", "keeper", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    )
    dropped = (
        probes.groupBy("shard", "copy")
        .cogroup(arrays.groupBy("shard", "copy"))
        .applyInPandas(_probe, "id bigint, line_no int")
        .groupBy("id")
        .agg(F.collect_set("line_no").alias("_dropped"))
        .withColumnRenamed("id", id_col)
    )
    whole = docs.withColumn(text_col, whole_text(text_col))
    return (
        with_results(whole, dropped, id_col)
        .withColumn("n_lines", F.size(F.split(text_col, "\n")).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)).cast("long"))
        .withColumn(text_col, _without_lines(text_col, "_dropped"))
        .drop("_dropped")
    )
