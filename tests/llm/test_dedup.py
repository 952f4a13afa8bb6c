"""Exact and near duplicates and repeated lines against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, line_dedup, simhash
from marquee.operators import components

SCHEMA = "doc_id bigint, text string, hash string, key int"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def table(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", 7) for i, text in texts], SCHEMA)


ODD = [
    (5, "one  two"),
    (3, "one\ttwo"),
    (9, "one two "),
    (2, None),
    (4, ""),
    (7, "One two"),
    (8, "é two"),
    (6, "é two"),
    (None, "no id"),
    (None, "é two"),
    (1, "word " * 30_000),
    (10, "word " * 30_000),
]


def expected_groups(texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[SPACE.sub(" ", text or "")].append(i)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return Counter((i, least(ids), len(ids), i == least(ids)) for ids in groups.values() for i in ids)


@pytest.mark.parametrize("key", [F.xxhash64, lambda body: F.length(body).cast("long")])
def test_equal_texts_also_when_keys_collide(spark, key):
    found = exact_dedup.find_duplicates(table(spark, ODD), key=key, capacity=2).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == expected_groups(ODD)


@pytest.mark.parametrize("crowded", [False, True])
def test_directory_splits_until_buckets_fit(spark, crowded):
    """Crowded keys differ in their last bits only, far below the first depth tried."""
    keys = spark.range(500) if crowded else spark.range(500).select(F.xxhash64("id").alias("id"))
    keys = keys.select(F.col("id").alias("key"))
    depth, slots = exact_dedup.directory(keys, capacity=20)
    sizes = [r["count"] for r in exact_dedup.in_buckets(keys, depth, slots).groupBy("bucket").count().collect()]
    assert sum(sizes) == 500 and max(sizes) <= 20
    depths = {int(r.bucket.split(":")[0]) for r in slots.select("bucket").distinct().collect()}
    assert len(depths) > 1 and (depth > 50) == crowded


def test_the_index_decides(spark, monkeypatch):
    """A copy that lands in the wrong bucket is not recognised as one."""
    docs = table(spark, [(i, f"text {i % 40}") for i in range(80)])
    groups = lambda: {row.group_size for row in exact_dedup.find_duplicates(docs, capacity=10).collect()}
    assert groups() == {2}
    place = exact_dedup.in_buckets
    stray = lambda *given: place(*given).withColumn("bucket", F.when(F.col("id") == 7, "lost").otherwise(F.col("bucket")))
    monkeypatch.setattr(exact_dedup, "in_buckets", stray)
    assert groups() == {1, 2}


def test_no_documents(spark):
    empty = table(spark, [])
    assert exact_dedup.find_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_its_definition(spark):
    texts = ["A b C d", "a b", "", "É x Y z  \n w", "a a a a a a", " one "]
    docs = table(spark, enumerate(texts))
    found = {r.id: r.fingerprint % 2**64 for r in simhash.fingerprints(docs).collect()}
    assert found == {i: plain_fingerprint(text) for i, text in enumerate(texts)}


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("max_bits,leaf_size", [(3, 50), (3, 10_000), (5, 50)])
def test_tree_search_connects_what_all_pairs_connect(spark, max_bits, leaf_size):
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(0, 2**63, 300)}
    for value in list(values)[:150]:
        for _ in range(3):
            for bit in rng.permutation(64)[: rng.integers(1, max_bits + 2)]:
                value ^= 1 << int(bit)
            values.add(value)
    prints = list(enumerate(int(np.uint64(v).view(np.int64)) for v in sorted(values)))
    links = simhash.near_links(spark.createDataFrame(prints, "node bigint, fingerprint bigint"), max_bits, leaf_size)
    found = smallest_reachable(range(len(prints)), [(r.a, r.b) for r in links.collect()])
    near = [(i, j) for i, a in prints for j, b in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits]
    assert near and found == smallest_reachable(range(len(prints)), near)


def test_documents_without_words_form_one_group(spark):
    docs = table(spark, [(4, None), (2, ""), (9, " \n"), (1, "some words here"), (1, "some words here")])
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 2), (4, 2), (9, 2)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 500)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert {found[i] for i in range(101, 161)} == {100}
    assert {found[i] for i in [*range(2, 50), 500]} == {1}


LINE = "a line that is long enough"
PAGES = [
    (1, f"{LINE}\nfirst\n  {LINE.upper()}\t"),
    (2, f"{LINE}\n{LINE}\nsecond"),
    (3, f"third\r\n{LINE}\r\nshort"),
    (4, f"short\n{'twice is not enough here'}"),
    (5, f"short\n{'twice is not enough here'}"),
    (6, "short"),
    (7, None),
    (8, ""),
    (9, "É" * 20 + "\n"),
    (10, "é" * 20 + "\n" + "É" * 20),
    (11, "É" * 20),
]


def test_repeated_lines_stay_in_the_last_document(spark):
    rows = line_dedup.drop_repeated_lines(table(spark, PAGES), shard_lines=1, probe_lines=2).collect()
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows}
    assert len(rows) == len(PAGES)
    assert found[1] == ("first", 3, 2)
    assert found[2] == ("second", 3, 2)
    assert found[3] == (PAGES[2][1], 3, 0)
    assert found[4] == (PAGES[3][1], 2, 0)
    assert found[7] == found[8] == ("", 1, 0)
    assert found[9] == ("", 2, 1)
    assert found[10] == ("é" * 20, 2, 1)
    assert found[11] == ("É" * 20, 1, 0)
    assert {(r.hash, r.key) for r in rows} == {("x", 7)}


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(3).integers(0, 2**63, 5000).astype(np.uint64)
    index = line_dedup.PerfectHash(keys)
    assert sorted(index.positions(keys)) == list(range(5000))
    assert len(index.positions(np.arange(10, dtype=np.uint64))) == 10


def test_repeated_rows_are_one_document(spark):
    docs = table(spark, [(1, f"{LINE}\none"), (1, f"{LINE}\none"), (2, LINE), (3, LINE)])
    rows = line_dedup.drop_repeated_lines(docs).collect()
    assert sorted((r.doc_id, r.text, r.n_dropped) for r in rows) == [(1, "one", 1), (1, "one", 1), (2, "", 1), (3, LINE, 0)]
