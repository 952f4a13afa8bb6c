"""The trie of conversations against one built from dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import prefix_trie

SCHEMA = "conv_id bigint, turns array<struct<role:string,text:string>>, depth string, node string"


def _expected(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((role or "", text or "") for role, text in turns or [])
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += children[path] == 0
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return Counter(
        (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), children[p], leaves[p], saved[p], digest(ends[p]))
        for p in list(members)
    )


def _built(spark, conversations, **options):
    rows = [(conv_id, turns, "x", "y") for conv_id, turns in conversations]
    return Counter(map(tuple, prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), **options).collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_dictionaries(spark, seed):
    """Few different turns, so ranges of a few conversations cut through most nodes; turns are made up."""
    chance = random.Random(seed)
    turn = lambda: (chance.choice(["user", "assistant"]), chance.choice(["", "yes", "no", "héé"]))
    conversations = [(i, [turn() for _ in range(chance.choice([0, 1, 2, 3, 40]))]) for i in range(300)]
    conversations += [(1000 + i, [("user", "hello"), ("assistant", "hi")]) for i in range(200)]
    chance.shuffle(conversations)
    assert _built(spark, conversations, range_turns=60) == _expected(conversations)


def test_odd_conversations(spark):
    given = [(3, None), (3, []), (5, [(None, None)]), (4, [("", "")]), (4, [("", "")]), (7, [("user", "x" * 100_000)] * 100)]
    assert _built(spark, given) == _expected(given)
    # Without an id a conversation is not a member.
    assert _built(spark, [*given, (None, [("user", "x")])]) == _expected(given)
    assert _built(spark, []) == Counter()
