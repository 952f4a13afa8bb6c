"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marquee.llm import lattice

SCHEMA = "vec_id bigint, embedding array<float>, n_links string, vector string"


def _rows(vectors, first=0):
    return [(first + i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in enumerate(vectors)]


def _found(df):
    return {row.vec_id: (row.n_links, row.component_id) for row in df.collect()}


def _all_pairs(rows):
    """Links and smallest reachable id of each row, by comparing every pair."""
    ids = [row[0] for row in rows]
    unit = np.array([row[1] for row in rows], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= lattice.MIN_COSINE
    reached = np.linalg.matrix_power(near.astype(float), 1) > 0
    for _ in range(len(ids)):
        wider = (reached.astype(float) @ near) > 0
        if (wider == reached).all():
            break
        reached = wider
    return {i: (int(near[k].sum()) - 1, min(np.array(ids)[reached[k]])) for k, i in enumerate(ids)}


@pytest.mark.parametrize("group", [1024, 8])
def test_equals_all_pairs(spark, group):
    """Clear copies, one crowded group and unrelated vectors; small groups cut crowded cells into blocks."""
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((20, 32))
    near = np.concatenate([centres + 0.05 * chance.standard_normal(centres.shape) for _ in range(2)])
    crowd = chance.standard_normal(32) + 0.04 * chance.standard_normal((60, 32))
    rows = _rows([*centres, *near, *crowd, *chance.standard_normal((100, 32)), *crowd[:3]])
    found = _found(lattice.near_duplicates(spark.createDataFrame(rows, SCHEMA), group=group))
    assert found == _all_pairs(rows)


def test_recall_at_the_threshold(spark):
    """Pairs at a cosine of just over 0.95 are the hardest to find."""
    chance = np.random.default_rng(5)
    first = chance.standard_normal((1500, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other = chance.standard_normal(first.shape)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.951 * first + np.sqrt(1 - 0.951**2) * other
    rows = spark.createDataFrame(_rows([*first, *second]), SCHEMA)
    for options in ({}, {"points": 2, "scale": 0.7, "cells": 16}):
        found = _found(lattice.near_duplicates(rows, **options))
        assert sum(links for links, _ in found.values()) / 3000 >= 0.93


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], [2, 0], [1e-30, 0], [1, 0], None, [], [0, 0], [1, None], [nan, 1], [inf, 1], [1, 0, 0], [-1, 0], [-0.0, 1], [0, 1]]
    rows = _rows(vectors) + [(None, [1.0, 0.0], "x", "y"), (11, [1.0, 0.0, 0.0], "x", "y")]
    result = lattice.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(result) == len(rows)
    found = sorted((row.vec_id, row.n_links, row.component_id) for row in result if row.vec_id is not None)
    # Five rows point along the first axis, the one without an id among them.
    expected = [(i, 4, 0) for i in range(4)] + [(i, 0, i) for i in range(4, 10)]
    expected += [(10, 1, 10), (11, 0, 11), (11, 1, 10), (12, 1, 12), (13, 1, 12)]
    assert found == sorted(expected)
    assert [(row.n_links, row.component_id) for row in result if row.vec_id is None] == [(4, 0)]


def test_without_rows(spark):
    assert lattice.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nearest_lattice_point():
    """No neighbour of the point found is nearer, and it is a point of the lattice."""
    values = np.random.default_rng(1).normal(scale=2, size=(500, 8))
    point = lattice.nearest_point(values)
    steps = lattice.shortest_vectors()
    assert len(steps) == 240 and np.allclose((steps**2).sum(axis=1), 2)
    assert (point.sum(axis=1) % 2 == 0).all() and (np.ptp(point % 1, axis=1) == 0).all()
    off = ((values - point) ** 2).sum(axis=1)
    assert all((((v - p - steps) ** 2).sum(axis=1) >= d - 1e-9).all() for v, p, d in zip(values, point, off))
