"""Runs of periodically repeated words, found with an enhanced suffix array.

A run is a stretch of words that repeats with a smallest period and that no
neighbouring word extends.  At the end of every run stands a branching square:
the same phrase of ``d`` words twice, at ``i`` and ``i + d``, whose two copies
share exactly ``d`` words.  Such pairs are neighbours in the suffix array in
this sense: the smallest common-prefix length between them is ``d``.  So each
position of the prefix-length array splits the suffixes around it into two
sides, and it is enough to look for ``i + d`` and ``i - d`` of the smaller
side's suffixes in the other side, through the inverse suffix array.  No tree
is built.  Each square found is then rotated to the left as far as it goes,
which gives the run, and squares of one run are merged.

Texts are handled many at a time in numpy.  A word counts as equal only within
its own text, so no suffix of one text is mixed up with those of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marquee.llm.text import whole_text

MIN_WORDS = 6
MIN_EXPONENT = 4
#: Words whose suffixes are sorted together.
WORDS_AT_ONCE = 1 << 18

RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted suffixes, and the rank of each position's next ``2**k`` symbols for every ``k``.

    Only suffixes that still tie are sorted again.  Symbols end with one that
    occurs once.
    """
    order = np.argsort(symbols, kind="stable")
    slots = np.arange(len(order))
    key, ranks = symbols[order], []
    rank = np.empty(len(order), dtype=np.int64)
    step = 1
    while True:
        new = np.ones(len(slots), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(slots)))
        rank[order[slots]] = np.repeat(slots[first], sizes)
        ranks.append(rank.copy())
        slots = slots[np.repeat(sizes > 1, sizes)]
        if not len(slots):
            return order, ranks
        tied = order[slots]
        key = rank[tied] * len(order) + rank[np.minimum(tied + step, len(order) - 1)]
        sort = np.argsort(key, kind="stable")
        order[slots], key = tied[sort], key[sort]
        step *= 2


def _reach(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` share."""
    shared = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        shared += (ranks[k][a + shared] == ranks[k][b + shared]) << k
    return shared


def _rotations(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols before ``a`` and before ``b`` are the same."""
    shared = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        at = a - shared - (1 << k)
        inside = at >= 0
        same = ranks[k][np.where(inside, at, 0)] == ranks[k][np.where(inside, b - shared - (1 << k), 0)]
        shared += (inside & same) << k
    return shared


def _borders(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the last one before it that is not larger, and the first smaller one after it."""
    lows = [lcp]
    while (1 << len(lows)) < len(lcp):
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    at = np.arange(len(lcp))
    left, right = at.copy(), at + 1
    for k in range(len(lows) - 1, -1, -1):
        jump = left - (1 << k)
        left = np.where((jump >= 0) & (lows[k][np.clip(jump, 0, len(lows[k]) - 1)] > lcp), jump, left)
        fits = right + (1 << k) <= len(lcp)
        right = np.where(fits & (lows[k][np.minimum(right, len(lows[k]) - 1)] >= lcp), right + (1 << k), right)
    return left - 1, right


def _squares(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every branching square."""
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    # Entry j lies between the suffixes j and j + 1.
    lcp = np.zeros(len(order) - 1, dtype=np.int64)
    near = np.flatnonzero(ranks[0][order[:-1]] == ranks[0][order[1:]])
    lcp[near] = _reach(ranks, order[near], order[near + 1])
    before, after = _borders(lcp)
    split = np.flatnonzero(lcp)
    low, high = before[split] + 1, after[split]
    left, right = split - low + 1, high - split
    small = np.minimum(left, right)
    begin = np.where(left <= right, low, split + 1)
    other = np.where(left <= right, split + 1, low), np.where(left <= right, high, split)
    entry = np.repeat(np.arange(len(split)), small)
    slot = np.arange(len(entry)) - np.repeat(np.cumsum(small) - small, small) + begin[entry]
    depth, suffix = lcp[split][entry], order[slot]
    starts, halves = [], []
    for there, start in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
        found = place[np.clip(there, 0, len(order) - 1)]
        hit = (there >= 0) & (there < len(order)) & (other[0][entry] <= found) & (found <= other[1][entry])
        starts.append(start[hit])
        halves.append(depth[hit])
    return np.concatenate(starts), np.concatenate(halves)


def runs_of(texts: list[list[int]], min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> np.ndarray:
    """The runs of each list of word numbers: text, start, length and period, in that order.

    A run has at least ``min_words`` words and ``min_exponent`` periods (2 or more).
    """
    sizes = np.array([len(words) + 1 for words in texts])
    begins = np.cumsum(sizes) - sizes
    ends = begins + sizes - 1
    codes = np.zeros(sizes.sum(), dtype=np.int64)
    inner = np.ones(len(codes), dtype=bool)
    inner[ends] = False
    codes[inner] = np.fromiter((word + 1 for words in texts for word in words), np.int64, int(inner.sum()))
    # The number of its text makes a word differ from those of other texts; 0 ends a text.
    owner = np.repeat(np.arange(len(texts)), sizes)
    order, ranks = _suffix_array(owner * (codes.max() + 1) + codes)
    start, period = _squares(order, ranks)
    end = start + 2 * period
    start = start - _rotations(ranks, start, start + period)
    length = end - start
    text = owner[start]
    kept = (length >= min_words) & (length >= min_exponent * period)
    found = np.stack([text, start - begins[text], length, period], axis=1)[kept]
    found = found[np.lexsort(found.T[::-1])]
    # Squares of a multiple of the period give the same run; the smallest comes first.
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    return found[new]


def _parts(texts: list[str]) -> Iterator[list[list[bytes]]]:
    """The words of each text, some ``WORDS_AT_ONCE`` words at a time."""
    part, size = [], 0
    for text in texts:
        part.append(text.encode("utf-8", "surrogatepass").split())
        size += len(part[-1]) + 1
        if size >= WORDS_AT_ONCE:
            yield part
            part, size = [], 0
    if part:
        yield part


def _described(words: list[bytes], runs: np.ndarray) -> tuple[list[dict], bytes]:
    """The runs of a text, and its words without what repeats the first period of a run."""
    if not len(runs):
        return [], b" ".join(words)
    dropped = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(dropped, runs[:, 1] + runs[:, 3], 1)
    np.add.at(dropped, runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    return [dict(zip(("start", "length", "period"), run)) for run in runs[:, 1:].tolist()], b" ".join(words[i] for i in kept)


def find_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_exponent: int = MIN_EXPONENT,
) -> DataFrame:
    """The periodic runs of every whole text.

    Returns the id, ``runs`` (start and length in words, and period, ordered by
    start and then period) and ``collapsed``, the text's words joined by one
    space without those that only repeat the first period of a run.  Words are
    separated by ASCII whitespace.  Null and empty texts have no runs and
    collapse to an empty text; every row gives one row, also where ids repeat
    or are missing.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words in _parts(batch["text"].to_pylist()):
                numbers: dict[bytes, int] = {}
                found = runs_of([[numbers.setdefault(word, len(numbers)) for word in text] for text in words], min_words, min_exponent)
                bounds = np.searchsorted(found[:, 0], np.arange(len(words) + 1))
                rows = [_described(text, found[a:b]) for text, a, b in zip(words, bounds, bounds[1:])]
                runs, texts = zip(*rows)
                yield pa.record_batch(
                    [
                        batch["id"].slice(at, len(words)),
                        pa.array(runs, pa.list_(pa.struct([(f.name, pa.int64()) for f in RUNS.elementType]))),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "runs", "collapsed"],
                )
                at += len(words)

    given = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    schema = StructType([given.schema["id"], StructField("runs", RUNS), StructField("collapsed", StringType())])
    return given.mapInArrow(search, schema).withColumnRenamed("id", id_col)
