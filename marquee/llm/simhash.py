"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint takes 64 bits from the hashes of a text's shingles: a bit is set
where more than half of them have it set.  Texts that share most shingles
differ in few bits.

To find all pairs within a few bits, fingerprints are cut into parts such that
two linked ones differ by at most one bit in some part.  Over each part stands
a vantage-point tree: every level has a vantage point, and a node's branches
are the distances to it.  By the triangle inequality two values one bit apart
lie in neighbouring branches at each level (never in the same one, as one bit
changes the distance by exactly one), so a fingerprint visits only the leaves
next to its own.  Leaves are searched in parallel, and each returns a spanning
tree of the links it finds rather than all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.llm.text import whole_text, with_results
from marquee.storage import saved

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints that a leaf of the tree holds on average.
LEAF_SIZE = 4000
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        span = zip(starts[at : at + _HASHES_AT_ONCE], stops[at : at + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in span][: n - at], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` of each document; null texts count as empty."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    return docs.select(F.col(id_col).alias("id"), hashed(whole_text(text_col)).alias("fingerprint"))


def _parts(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each part; one of them differs by one bit at most."""
    count = max_bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:])]


def _vantage_points(width: int, levels: int) -> list[int]:
    """Repeatable random values of ``width`` bits with half of the bits set."""
    order = np.random.default_rng(width)
    return [sum(1 << int(bit) for bit in order.permutation(width)[: width // 2]) for _ in range(levels)]


def _levels(count: int, width: int, leaf_size: int) -> int:
    """Tree height at which the average value shares its leaf with ``leaf_size`` others.

    Distances to a vantage point are spread binomially over ``width`` bits; two
    values share one with probability ``1 / sqrt(pi * width)``.
    """
    return max(1, math.ceil(math.log(max(count / leaf_size, 1)) / math.log(math.sqrt(math.pi * width))))


def _leaves(part: int, first_bit: int, width: int, levels: int) -> Column:
    """The leaves in which a fingerprint is searched.

    Its own leaf, and of the leaves one bit away those further from the first
    vantage point: the other half meets it from the other side.
    """
    value = F.shiftrightunsigned("fingerprint", first_bit).bitwiseAND(F.lit((1 << width) - 1))
    distances = [F.bit_count(value.bitwiseXOR(F.lit(v))) for v in _vantage_points(width, levels)]
    steps = [()]
    for level in range(levels):
        steps = [(*s, step) for s in steps for step in ((1,) if level == 0 else (-1, 1))]
    return F.array(*(F.concat_ws(".", F.lit(part), *(d + F.lit(s) for d, s in zip(distances, step))) for step in [(0,) * levels, *steps]))


def _spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the values that differ in at most ``max_bits`` bits."""
    n = len(values)
    rows = max(1, (1 << 21) // max(n, 1))
    linked = np.zeros(n, dtype=bool)
    for at in range(0, n, rows):
        near = np.bitwise_count(values[at : at + rows, None] ^ values[None, :]) <= max_bits
        linked[at : at + rows] = near.sum(axis=1) > 1
    left = np.flatnonzero(linked)
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(values[left] ^ values[here]) <= max_bits
            found, left = left[near], left[~near]
            links.extend((here, there) for there in found)
            reached.extend(found)
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect whatever pairs of fingerprints connect.

    ``prints`` has a ``node`` for each distinct ``fingerprint``.  Any two within
    ``max_bits`` bits are connected through links between such pairs.
    """
    count = prints.count()
    leaves = []
    for part, (first_bit, width) in enumerate(_parts(max_bits)):
        leaves.append(_leaves(part, first_bit, width, _levels(count, width, leaf_size)))
    placed = prints.select("node", "fingerprint", F.explode(F.concat(*leaves)).alias("leaf"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        links = _spanning_links(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

    return placed.groupBy("leaf").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """The near-duplicate group of each document.

    Returns the id, ``fingerprint`` and ``component_id``, the smallest id that
    links of at most ``max_bits`` differing bits reach, the document itself
    included.  Texts without words have fingerprint 0 and are linked like any
    other.  Ids should be unique; rows without an id form no links and get a
    null component.
    """
    hashed = saved(fingerprints(docs, id_col, text_col, shingle_words))
    # Copies share a fingerprint and count as one node, named by its smallest id.
    prints = saved(hashed.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")))
    components = connected_components(near_links(prints, max_bits, leaf_size))
    groups = with_results(prints, components, "node").select(
        F.col("fingerprint").alias("shared"), F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(groups, hashed.fingerprint == groups.shared, "left").select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
