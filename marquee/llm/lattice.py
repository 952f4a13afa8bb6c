"""Near duplicates among embeddings by hashing to points of the E8 lattice.

Each table projects the vectors to eight dimensions at random and rounds the
projections to the nearest point of the E8 lattice, the densest packing there
is in eight dimensions: its cells are rounder than cubes, so similar vectors
share a cell more often at the same cell size.  A vector is filed under its own
cell and the neighbouring cells nearest to its projection, and vectors that
meet in a cell are linked where their cosine reaches the threshold.

Two vectors can meet in several cells.  Every vector carries the list of its
cells, and a pair counts only in the smallest cell that both lists hold, so
links are counted where they are found and no pair leaves its task.

With the default parameters two vectors at a cosine of exactly 0.95 meet with
a probability of 0.97, and more similar ones practically always.  About one
unrelated pair in 400 is compared.  Beyond some 10 million vectors, two lattice
points to a cell (``points=2, scale=0.7, cells=16``) find as much and compare
one in 25,000.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marquee.operators.components import connected_components
from marquee.storage import saved

MIN_COSINE = 0.95
TABLES = 2
CELLS = 6
SCALE = 1.0
#: Vectors that a task compares with each other at once.
GROUP = 1024


def shortest_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a cell to its neighbours."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs):
        row[i], row[j] = a, b
    halves = np.array(list(itertools.product((0.5, -0.5), repeat=8)))
    return np.concatenate([whole, halves[(halves < 0).sum(axis=1) % 2 == 0]])


def _even_point(values: np.ndarray) -> np.ndarray:
    """The nearest integer point with an even sum: an odd one gives way where it was closest."""
    point = np.rint(values)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = values[odd] - point[odd]
    at = np.abs(off).argmax(axis=1)
    point[odd, at] += np.where(off[np.arange(len(odd)), at] >= 0, 1, -1)
    return point


def nearest_point(values: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers."""
    whole, half = _even_point(values), _even_point(values - 0.5) + 0.5
    nearer = ((values - whole) ** 2).sum(axis=1) <= ((values - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def cell_codes(unit: np.ndarray, tables: int, cells: int, scale: float, points: int) -> np.ndarray:
    """The codes of the ``tables * cells`` cells of each unit vector.

    A cell is ``points`` lattice points together.  Its neighbours replace one
    of them by the next nearest.
    """
    n, size = unit.shape
    steps = shortest_vectors()
    chance = np.random.default_rng(size)
    codes = []
    for _ in range(tables):
        placed = (unit @ chance.standard_normal((size, 8 * points)) * scale).reshape(n * points, 8)
        mix = chance.integers(1, 1 << 62, (points, 8)) * 2 + 1
        own = nearest_point(placed)
        near = ((placed - own) @ steps.T).reshape(n, -1)
        own_code = ((2 * own).astype(np.int64).reshape(n, points, 8) * mix).sum(axis=(1, 2)) + chance.integers(1 << 62)
        moves = np.einsum("rk,pk->pr", (2 * steps).astype(np.int64), mix).reshape(-1)
        best = np.argsort(-near, axis=1, kind="stable")[:, : cells - 1]
        codes += [own_code[:, None], own_code[:, None] + moves[best]]
    return np.concatenate(codes, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.reshape(-1)))


def _directions(column: pa.Array) -> np.ndarray:
    """Vectors of one length scaled to length one, in double precision."""
    vectors = _matrix(column).astype(np.float64)
    # Dividing by the largest component first keeps squares in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _coded(classes: DataFrame, tables: int, cells: int, scale: float, points: int) -> DataFrame:
    """Each class with its vector and cells."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                codes = cell_codes(_directions(rows["vector"]), tables, cells, scale, points)
                columns = [*(rows[name] for name in ("node", "copies", "size", "vector")), _lists(codes)]
                yield pa.record_batch(columns, ["node", "copies", "size", "vector", "cells"])

    given = classes.select("node", "copies", F.size("vector").alias("size"), "vector")
    return given.mapInArrow(code, StructType([*given.schema, StructField("cells", ArrayType(LongType()))]))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links ``a[i]``-``b[i]`` reach from each of ``n`` rows."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _linked(group: pa.Table, min_cosine: float) -> pa.Table:
    """Link counts and linked groups among the vectors of one group of cells."""
    group = group.combine_chunks()
    column = lambda name: group[name].chunk(0)
    node, copies, cell, block = (column(name).to_numpy() for name in ("node", "copies", "cell", "block"))
    first, second = column("first").to_numpy(), column("second").to_numpy()
    vectors, cells = _directions(column("vector")), _matrix(column("cells"))
    n, links, pairs = len(node), np.zeros(len(node), dtype=np.int64), []
    for at in range(0, n, GROUP):
        a, b = np.nonzero(vectors[at : at + GROUP] @ vectors[at:].T >= min_cosine)
        a, b = a[a < b] + at, b[a < b] + at
        same = (cell[a] == cell[b]) & (first[a] == first[b]) & (second[a] == second[b])
        # A pair of two different blocks is compared where these two meet.
        same &= (block[a] != block[b]) | (first[a] == second[a])
        a, b = a[same], b[same]
        least = np.full(len(a), np.iinfo(np.int64).max)
        for code in cells.T:
            shared = (code[a, None] == cells[b]).any(axis=1)
            least = np.where(shared, np.minimum(least, code[a]), least)
        a, b = a[least == cell[a]], b[least == cell[a]]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append((a, b))
    root = _roots(n, *(np.concatenate(side) for side in zip(*pairs)))
    found = links > 0
    return pa.table({"node": node[found], "root": node[root[found]], "links": links[found]})


def _search(coded: DataFrame, min_cosine: float, group: int) -> DataFrame:
    """``node``, another node of its linked group and the links found, cell by cell.

    A cell with more than ``group`` vectors is cut into blocks, and every two
    blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("count") / group)
    sizes = coded.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    groups = sizes.agg(F.ceil(F.sum(F.col("count") * blocks) / group).alias("n")).first()["n"] or 1
    crowded = saved(sizes.where(F.col("count") > group).select("cell", blocks.alias("blocks")))
    last = (F.coalesce("blocks", F.lit(1)) - 1).cast("int")
    met = (
        coded.withColumn("cell", F.explode("cells"))
        .join(crowded, "cell", "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), last + 1).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .withColumn("place", F.pmod(F.xxhash64("cell", "first", "second"), F.lit(int(groups))))
    )
    return (
        met.drop("blocks", "other")
        .groupBy("size", "place")
        .applyInArrow(lambda rows: _linked(rows, min_cosine), "node bigint, root bigint, links bigint")
    )


def _comparable(vector: Column) -> Column:
    """Whether a vector has a direction: all components finite, one not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(
    rows: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_cosine: float = MIN_COSINE,
    tables: int = TABLES,
    cells: int = CELLS,
    scale: float = SCALE,
    points: int = 1,
    group: int = GROUP,
) -> DataFrame:
    """The links and the near-duplicate group of each vector.

    Returns one row per row: the id, ``n_links`` (other rows with a cosine of
    at least ``min_cosine``) and ``component_id``, the smallest id that links
    reach, its own included.  Equal vectors are compared once and count as
    often as they occur.  Vectors that are null, empty, zero or hold a null or
    a value that is not finite have no links, and only vectors of one length
    are compared.  Repeated ids are separate rows; rows without an id link
    like others but never name a group.
    """
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    kept = given.where(_comparable(F.col("vector")))
    classes = saved(
        kept.groupBy("vector")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    coded = saved(_coded(classes, tables, cells, scale, points))
    found = saved(_search(coded, min_cosine, group))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = saved(
        classes.select("node", "first_id", "copies")
        .join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "node",
            "first_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    names = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = classes.select(F.col("vector").alias("shared"), "node").join(
        nodes.join(names, "component").select("node", "n_links", "component_id"), "node"
    )
    return given.join(groups, given.vector == groups.shared, "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
