"""Periodic runs against a search of every period."""

from __future__ import annotations

import random

from marquee.llm import repeats, runs

SCHEMA = "doc_id bigint, text string, runs string, id string"


def _every_period(words, min_words, min_exponent):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(min_words, min_exponent * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_equals_every_period():
    chance = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(chance.randint(1, 5)):
            words = [chance.randrange(chance.randint(1, 4)) for _ in range(chance.choice([0, 1, 2, 7, 25, 60]))]
            phrase = words[: chance.randint(1, 6)]
            texts.append(words + phrase * chance.choice([0, 0, 2, 5]))
        least = chance.choice([(6, 4), (2, 2), (4, 3)])
        found = [[] for _ in texts]
        for text, *run in repeats.runs_of(texts, *least).tolist():
            found[text].append(tuple(run))
        assert found == [_every_period(words, *least) for words in texts]


def test_odd_texts(spark):
    rows = [
        (1, "say it again say it\tagain say  it again say it again now", "x", "y"),
        (2, "a a a a a", "x", "y"),
        (2, "a a a a a a", "x", "y"),
        (3, None, "x", "y"),
        (4, " \n ", "x", "y"),
        (None, "b c d b c d b c d b c d b", "x", "y"),
        (5, "x " + "to be " * 150_000, "x", "y"),
    ]
    result = repeats.find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    found = sorted((row.doc_id or 0, [tuple(run) for run in row.runs], row.collapsed) for row in result)
    assert found == [
        (0, [(0, 9, 2)], "b c d"),
        (1, [(0, 12, 3)], "say it again now"),
        (2, [], "a a a a a"),
        (2, [(0, 6, 1)], "a"),
        (3, [], ""),
        (4, [], ""),
        (5, [(1, 300_000, 2)], "x to be"),
    ]
    assert repeats.find_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_reported_columns(spark):
    """The longest run leads; digests cover all runs and the text that stays."""
    import hashlib

    rows = [(1, "a a a a a a b " + "c d " * 4, "x", "y"), (2, "plain words", "x", "y")]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {row.doc_id: tuple(row)[1:] for row in runs.periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        1: (2, 7, 8, 2, 4000, sha("0,6,1\n7,8,2\n"), sha("a b c d")),
        2: (0, None, None, None, None, sha(""), sha("plain words")),
    }
