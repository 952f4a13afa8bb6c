"""The delivery gate, taste segments and movie bundles against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from marquee.plans import gate

HEADER = "userId,movieId,rating,timestamp"


def _delivery(chance, ratings):
    return [HEADER, *(f"{chance.randrange(99)},{chance.randrange(99)},{rating},5" for rating in ratings)]


def _plain_verdicts(files):
    accepted, verdicts = [], []
    for name, lines in sorted(files.items()):
        ratings = [float(line.split(",")[2]) for line in lines[1:]]
        if not ratings:
            continue
        distance = None
        if len(ratings) >= 100 and len(accepted) >= 1000:
            share = lambda values, x: sum(v <= x for v in values) / len(values)
            distance = max(abs(share(ratings, x) - share(accepted, x)) for x in {*ratings, *accepted})
        passes = distance is None or round(distance, 9) <= 0.1
        verdicts.append((name, len(ratings), len(accepted), distance, passes))
        accepted += ratings if passes else []
    return verdicts, accepted


def test_gate_one_by_one_and_all_at_once(spark, scratch):
    """Made-up deliveries: usual ones, one of top ratings only, a small odd one and one without ratings."""
    chance = random.Random(6)
    usual = lambda n: [chance.choice([1.0, 2.0, 3.0, 4.0, 5.0]) for _ in range(n)]
    spreads = [usual(600), usual(600), [5.0] * 200, [5.0] * 50, [], usual(300), [1.0] * 30 + usual(90)]
    files = {f"r-{i}.csv": _delivery(chance, ratings) for i, ratings in enumerate(spreads)}
    rows = [(name, at, line) for name, lines in files.items() for at, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file string, line_no int, line string")
    verdicts, accepted = _plain_verdicts(files)
    assert {v[0] for v in verdicts if not v[4]} == {"r-2.csv", "r-6.csv"}
    for name in files:
        found = gate.gate_deliveries(lines.where(lines.file == name), f"{scratch}/single")
    found_at_once = gate.gate_deliveries(lines, f"{scratch}/together")
    near = lambda rows: sorted((file, n, m, d and round(d, 9), a) for file, n, m, d, a in rows)
    assert near(found.collect()) == near(found_at_once.collect()) == near(verdicts)
    assert near(gate.gate_deliveries(lines, f"{scratch}/together").collect()) == near(verdicts)
    assert sorted(row.rating for row in gate.accepted_ratings(spark, f"{scratch}/together").collect()) == sorted(accepted)
    assert gate.held_ratings(spark, f"{scratch}/together").count() == 320
