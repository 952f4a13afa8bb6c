"""The trie of shared beginnings of conversations.

Training on conversations that begin alike repeats work; the trie shows how
much, and where conversations branch.  A node at depth ``d`` stands for all
conversations with the same first ``d`` turns.

Conversations become rows of turn ids, sorted and dealt out by range, so those
that begin alike lie side by side.  Each task lays its rows out as padded
matrices, a tile of turns at a time, and sorts them with numpy.  A node starts
where a row differs from the one above in any turn so far, so change masks
accumulated by OR along the row mark the nodes of every depth, and ``reduceat``
sums up their members.

Only the nodes on the first and the last row of a range can go on in another
range.  Their parts are combined in one small task, which sees two rows for
each range.  Equal conversations are ordered by id and split like others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import saved

#: Turns that a task sorts on average.
RANGE_TURNS = 500_000
#: Turns side by side in a padded matrix.
TILE = 16
_PAD = np.iinfo(np.int64).min
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")
_EMPTY = hashlib.sha256(b"").hexdigest()

_NODE = "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_chars bigint"
#: ``side`` is 0 on the first row of a range, 1 on its last, null elsewhere.
_PART = f"part int, side int, parent_side int, {_NODE}, first bigint, second bigint, chars bigint, ends string"
_WHOLE = f"part int, side int, node bigint, leads boolean, {_NODE}"


def _tile(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray, rows: np.ndarray, at: int) -> np.ndarray:
    """The turns ``at`` to ``at + TILE`` of the given rows, padded; two numbers a turn."""
    place = np.arange(at, min(at + TILE, int(sizes[rows].max())))
    inside = place < sizes[rows, None]
    tile = turns[np.where(inside, begins[rows, None] + place, 0)]
    tile[~inside] = _PAD
    return tile


def _sorted_rows(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Rows in the order of their turns, shorter ones first, then of their ids."""
    rank = np.zeros(len(ids), dtype=np.int64)
    for at in range((int(sizes.max()) - 1) // TILE * TILE, -1, -TILE):
        rows = np.flatnonzero(sizes > at)
        tile = _tile(turns, begins, sizes, rows, at).reshape(len(rows), -1)
        order = np.lexsort((rank[rows], *tile.T[::-1]))
        tile, later = tile[order], rank[rows][order]
        changed = (tile[1:] != tile[:-1]).any(axis=1) | (later[1:] != later[:-1])
        rank[rows[order]] = np.cumsum(np.append(True, changed))
    return np.lexsort((ids, rank))


def _levels(turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, the sorted rows that reach it and where among them its nodes start."""
    rows = np.arange(len(sizes))
    yield rows, np.array([0])
    label = np.zeros(len(sizes), dtype=np.int64)
    for at in range(0, int(sizes.max()), TILE):
        rows = np.flatnonzero(sizes > at)
        tile = _tile(turns, begins, sizes, rows, at)
        changed = np.ones(tile.shape[:2], dtype=bool)
        changed[1:] = (tile[1:] != tile[:-1]).any(axis=2)
        changed[1:, 0] |= label[rows[1:]] != label[rows[:-1]]
        starts = np.logical_or.accumulate(changed, axis=1)
        for column in range(tile.shape[1]):
            label[rows] = np.cumsum(starts[:, column])
            reached = rows[sizes[rows] > at + column]
            yield reached, np.flatnonzero(np.append(True, label[reached[1:]] != label[reached[:-1]]))


def _nodes(
    turns: np.ndarray, begins: np.ndarray, sizes: np.ndarray, values: Callable[[int, np.ndarray], dict[str, np.ndarray]], open_ends: bool
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """All nodes over sorted rows, and the node of each row at every depth that it reaches.

    ``values`` gives what each row brings to its node at a depth.  With
    ``open_ends``, nodes of the first and the last row keep to themselves what
    they sum up, as other ranges may add to it.
    """
    levels, at, total = [], np.full(len(sizes), -1), 0
    path = []
    for depth, (rows, starts) in enumerate(_levels(turns, begins, sizes)):
        brought = values(depth, rows)
        level = {name: np.add.reduceat(brought[name], starts) for name in _SUMS}
        level |= {"conv_id": np.minimum.reduceat(brought["conv_id"], starts), "chars": brought["chars"][starts]}
        level |= {"depth": np.full(len(starts), depth), "row": rows[starts], "parent": at[rows[starts]]}
        side = np.full(len(starts), -1)
        if open_ends:
            side[-1] = 1 if rows[-1] == len(sizes) - 1 else -1
            side[0] = 0 if rows[0] == 0 else side[0]
        level["side"] = side
        at[rows] = total + np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        path.append(at[rows])
        total += len(starts)
        levels.append(level)
    first = total
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        first -= len(level["row"])
        whole = level["side"] < 0
        level["n_leaves"] += whole & (level["n_children"] == 0)
        level["saved_chars"] += np.where(whole, (level["n_convs"] - 1) * level["chars"], 0)
        if depth:
            above, parent = levels[depth - 1], level["parent"][whole] - (first - len(levels[depth - 1]["row"]))
            np.add.at(above["n_children"], parent, 1)
            for name in ("n_leaves", "saved_chars"):
                np.add.at(above[name], parent, level[name][whole])
    return {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}, path


def _range_nodes(table: pa.Table, part: int) -> pa.Table:
    """The nodes of one range of conversations."""
    table = table.combine_chunks()
    ids, turns, chars = (table[name].chunk(0) for name in ("id", "turns", "chars"))
    ids, sizes = ids.to_numpy(), chars.value_lengths().to_numpy().astype(np.int64)
    # One more turn at the end, as there may be none at all.
    turns = np.append(turns.flatten().to_numpy(), [0, 0]).reshape(-1, 2)
    chars = chars.flatten().to_numpy()
    begins = np.cumsum(sizes) - sizes
    order = _sorted_rows(turns, begins, sizes, ids)
    ids, sizes, begins = ids[order], sizes[order], begins[order]

    def values(depth: int, rows: np.ndarray) -> dict[str, np.ndarray]:
        nothing = {name: np.zeros(len(rows), dtype=np.int64) for name in (*_SUMS, "chars")}
        counted = {"n_convs": np.ones(len(rows), dtype=np.int64), "conv_id": ids[rows]}
        return nothing | counted | ({"chars": chars[begins[rows] + depth - 1].astype(np.int64)} if depth else {})

    nodes, path = _nodes(turns, begins, sizes, values, open_ends=True)
    # Where each conversation ends.
    last = np.empty(len(ids), dtype=np.int64)
    for depth, at in enumerate(path):
        last[sizes >= depth] = at
    starts = np.flatnonzero(np.append(True, last[1:] != last[:-1]))
    ends = np.full(len(nodes["row"]), None, dtype=object)
    for a, b in zip(starts, np.append(starts[1:], len(ids))):
        told = ",".join(map(str, ids[a:b].tolist()))
        ends[last[a]] = told if nodes["side"][last[a]] >= 0 else hashlib.sha256(told.encode()).hexdigest()
    place = begins[nodes["row"]] + nodes["depth"] - 1
    turn = np.where(nodes["depth"][:, None] > 0, turns[np.maximum(place, 0)], 0)
    above = np.maximum(nodes["parent"], 0)
    top = nodes["parent"] < 0
    columns = {name: nodes[name] for name in ("depth", "conv_id", *_SUMS, "chars", "side")} | {
        "part": np.full(len(ends), part),
        "parent_side": np.where(top, -1, nodes["side"][above]),
        "parent_conv_id": nodes["conv_id"][above],
        "first": turn[:, 0],
        "second": turn[:, 1],
        "ends": ends,
    }
    # A node on both the first and the last row is listed for each, but counted once.
    both = np.array([at[-1] for depth, at in enumerate(path) if sizes[0] >= depth and sizes[-1] >= depth and at[0] == at[-1]])
    again = {name: column[both] for name, column in columns.items()} | {name: np.zeros(len(both), dtype=np.int64) for name in _SUMS}
    again |= {"side": np.ones(len(both), dtype=np.int64), "ends": np.full(len(both), None, dtype=object)}
    return _arrow({name: np.concatenate([column, again[name]]) for name, column in columns.items()}, _PART)


def _arrow(columns: dict[str, np.ndarray], schema: str) -> pa.Table:
    """The columns of ``schema``; negative sides are null."""
    types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [field.split() for field in schema.split(", ")]
    absent = lambda name: columns[name] < 0 if name.endswith("side") else None
    return pa.table({name: pa.array(columns[name], types[kind], mask=absent(name)) for name, kind in fields})


def _combined(table: pa.Table) -> pa.Table:
    """The nodes that lie on the first or the last row of a range, put together from all ranges."""
    table = table.sort_by([("part", "ascending"), ("side", "ascending"), ("depth", "ascending")]).combine_chunks()
    given = {name: table[name].to_numpy() for name in ("part", "side", "depth", "first", "second", "conv_id", "chars", *_SUMS)}
    begins = np.flatnonzero(given["depth"] == 0)
    sizes = np.diff(np.append(begins, len(table))) - 1
    turns = np.stack([given["first"], given["second"]], axis=1)
    values = lambda depth, rows: {name: given[name][begins[rows] + depth] for name in (*_SUMS, "conv_id", "chars")}
    nodes, path = _nodes(turns, begins + 1, sizes, values, open_ends=False)
    node = np.empty(len(table), dtype=np.int64)
    for depth, at in enumerate(path):
        node[begins[sizes >= depth] + depth] = at
    parent = nodes["parent"][node]
    columns = {name: nodes[name][node] for name in ("depth", "conv_id", *_SUMS)}
    columns |= {"part": given["part"], "side": given["side"], "node": node}
    columns["leads"] = np.isin(np.arange(len(node)), np.unique(node, return_index=True)[1])
    columns["parent_conv_id"] = np.where(parent < 0, 0, nodes["conv_id"][parent])
    return _arrow(columns, _WHOLE)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces, which come in order, without joining them."""
    node = digest = None
    done: list[tuple[int, str]] = []
    for batch in batches:
        for at, piece in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if at != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = at, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    done += [(node, digest.hexdigest())] if digest else []
    if done:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["node", "ends_sha256"])


def build_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns", range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations.

    ``turns_col`` is an array of structs with ``role`` and ``text``; nulls in
    it count as empty, and a null array as no turns.  Returns ``depth`` (0 for
    the root), ``conv_id`` (smallest member), ``parent_conv_id`` (that of the
    node above; null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_chars`` (characters that need no second reading when every turn of
    the subtree is read once) and ``ends_sha256``, a digest of the ids of the
    conversations that end here, which stays small however many they are.

    Repeated ids are separate members.  Conversations without an id are left
    out, and without any conversation there is no root.  Turns are told apart
    by 128 bits of hashes.
    """
    turn = lambda t: F.array(F.xxhash64(t.role, t.text), F.xxhash64(F.lit(1), t.text, t.role))
    filled = F.transform(
        F.coalesce(turns_col, F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(F.coalesce(t.role, F.lit("")).alias("role"), F.coalesce(t.text, F.lit("")).alias("text")),
    )
    rows = saved(
        conversations.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).cast("long").alias("id"), filled.alias("filled"))
        .select("id", F.flatten(F.transform("filled", turn)).alias("turns"), F.transform("filled", lambda t: F.length(t.text)).alias("chars"))
    )
    spark = rows.sparkSession
    turns = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = max(spark.sparkContext.defaultParallelism, -(-turns // range_turns))

    def in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [batch for batch in batches if batch.num_rows]:
            yield from _range_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId()).to_batches()

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [batch for batch in batches if batch.num_rows]:
            yield from _combined(pa.Table.from_batches(held)).to_batches()

    parts = saved(rows.repartitionByRange(ranges, "turns", "id").mapInArrow(in_range, _PART))
    edges = parts.where("side is not null")
    whole = saved(edges.drop("ends").repartition(1).mapInArrow(across, _WHOLE))
    ends = (
        edges.where("ends is not null")
        .join(whole.select("part", "side", "depth", "node"), ["part", "side", "depth"])
        .select("node", "part", "side", "ends")
        .repartition("node")
        .sortWithinPartitions("node", "part", "side")
        .mapInArrow(_digests, "node bigint, ends_sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    digest = F.coalesce("ends_sha256", F.lit(_EMPTY)).alias("ends_sha256")
    shared = whole.where("leads").join(ends, "node", "left").withColumn("parent_conv_id", F.expr("if(depth > 0, parent_conv_id, null)"))
    above = whole.select("part", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    own = (
        parts.where("side is null")
        .join(above, ["part", "parent_side", "depth"], "left")
        .withColumns({"parent_conv_id": F.coalesce("above", "parent_conv_id"), "ends_sha256": F.col("ends")})
    )
    return own.select(*columns, digest).unionByName(shared.select(*columns, digest))
