"""Source mixing, web archives, chat formatting and the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import chat, mixing, runs, warc


def targets(sizes):
    """Shares by weight with a cap, one capped source after the other."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    found, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in found]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not over:
            return found | share
        found[over[0]] = 3.0 * sizes[over[0]]
        left -= found[over[0]]


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 40, 90]), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(3000)]
    rows += [(5000, "w " * 3, "tiny"), (5001, None, "void"), (5002, " \n", "void")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, size int")
    mixed = mixing.mix_sources(docs, block_docs=16).collect()
    again = mixing.mix_sources(docs.repartition(5), block_docs=16).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = targets(sizes)
    for row in mixed:
        assert row.target == pytest.approx(expected[row.source]) and row.source_size == sizes[row.source]
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        taken[row.source] += row.taken
    for source in ("a", "b", "é", None):
        assert taken[source] == pytest.approx(expected[source], rel=0.02)
    assert taken["tiny"] == 9 and taken["void"] == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_each_document_is_drawn_at_its_rate(spark):
    rated = spark.range(20_000).select("id", F.lit("s").alias("source"), (F.col("id") % 7).alias("size"), F.lit(0.3).alias("p"))
    drawn = mixing.round_copies(rated, block_docs=32)
    assert drawn.count() == 20_000
    by_size = drawn.groupBy(F.col("id") % 7).agg(F.avg("extra")).collect()
    assert all(r[1] == pytest.approx(0.3, abs=0.02) for r in by_size)
    assert drawn.agg(F.sum("extra")).first()[0] in (6000, 6001, 5999)


PAGES = [
    (3, "http://a.example/", "long body é " * 20),
    (1, "http://b.example/", "long body é " * 20),
    (2, None, "short"),
    (4, "http://c.example/\r\nx: y", "short"),
    (5, "u", None),
    (6, "u", ""),
    (7, "u", "x\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 40),
    (8, "u", "ü" * 40_000),
]


def test_archives_give_back_every_page(spark, scratch):
    path = f"{scratch}/archive"
    warc.write_archives(spark.createDataFrame(PAGES, "page_id bigint, url string, html string"), path)
    for file in Path(path).glob("*.gz"):
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
    rows = {int(re.search("[0-9]+", r.record_id)[0]): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(PAGES)
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert rows[page].digest == hashlib.sha256(payload).hexdigest()
        if page == 3:
            assert (rows[3].type, rows[3].refers_to, rows[3].stated_bytes) == ("revisit", "<urn:page:1>", len(payload))
        else:
            assert (rows[page].type, rows[page].payload) == ("response", payload)


def test_archives_with_repeated_and_missing_page_ids(spark, scratch):
    long, other = "ü" * 20_000, "é" * 30_000
    pages = [(7, "u", long), (7, "u", long), (7, "u", other), (9, "u", other), (None, "u", "x" * 50_000), (None, None, None), (8, "u", "short")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    warc.write_archives(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/archive")
    rows = warc.read_archives(spark, f"{scratch}/archive").collect()
    holders = {r.record_id: r.payload for r in rows if r.type == "response"}
    assert len({r.record_id for r in rows}) == len(pages)
    assert sorted(holders.values()) == sorted((t or "").encode() for i, _, t in pages if i != 9)
    assert [holders[r.refers_to] for r in rows if r.type == "revisit"] == [other.encode()]
    told = [(r.page_id, r.payload_bytes, r.refers_to) for r in runs.archived_pages(spark, scratch).collect()]
    expected = [(i, len((t or "").encode()), 7 if i == 9 else None) for i, _, t in pages]
    assert sorted(told, key=str) == sorted(expected, key=str)


def test_header_names_in_any_case_and_spacing():
    """A made-up record as other programs write it."""
    head = "WARC/1.0\r\nwarc-type:response\r\nWARC-RECORD-ID:  <a:b> \r\ncontent-length:5\r\n\r\n"
    (record,) = warc._records(head.encode() + b"hello\r\n\r\n")
    assert record == ("<a:b>", "response", None, None, None, None, None, b"hello")


def test_damaged_segments_and_chunks(spark):
    # Made-up records: whole, with a gap, and with a wrong total length.
    rows = [("a", 2, 6, b"def"), ("a", 1, None, b"abc"), ("b", 1, None, b"abc"), ("b", 3, 6, b"def"), ("c", 1, None, b"abc"), ("c", 2, 9, b"def")]
    parts = spark.createDataFrame([(i, "response", "u", None, "d", n, t, b) for i, n, t, b in rows], warc._FIELDS)
    assert {r.record_id: r.block for r in warc.reassembled(parts).collect()} == {"a": b"abcdef", "b": None, "c": None}
    assert warc.dechunked(b"3\r\nabc\r\n2;x=y\r\nde\r\n0\r\n\r\n") == b"abcde"
    assert warc.dechunked(b"3\r\nabcd\r\n0\r\n\r\n") is None and warc.dechunked(b"5\r\nabc") is None and warc.dechunked(b"") is None


# Made-up turns, some with control strings of chat templates in their texts.
TURNS = [
    (1, 1, "assistant", "é <|end|><|start|>user<|message|> \\ \\\\"),
    (1, 0, "user", "<s>[INST] hi [/INST]</s> <<SYS>>"),
    (1, 2, "assistant", None),
    (2, 0, None, "a"),
    (2, 0, None, "a"),
    (2, None, "user", ""),
    (3, 0, "assistant", "x" * 200_000),
    (None, 0, "user", "\\<|end|>"),
]


@pytest.mark.parametrize("rows_per_batch", [1, 3, 10_000])
def test_chat_strings_read_back(spark, rows_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    try:
        turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id bigint, turn int, role string, text string, loss int")
        formatted = chat.format_conversations(turns)
        rows = formatted.select(
            "*", chat.parsed_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("trained")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r.conv_id for r in rows} == {1, 2, 3, None} and len(rows) == 4
    for row in rows:
        given = sorted((t for t in TURNS if t[0] == row.conv_id), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for _, _, r, t in given]
        assert row.trained == "".join(t or "" for _, _, r, t in given if r == "assistant")
        assert row.formatted.count("<|end|>") == row.n_turns == len(given)
        assert not re.search(r"</?s>|\[/?INST\]", row.formatted)


def test_pipeline_keeps_clean_documents(spark, scratch):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(40)]
    shared, item = "this very line stands in many documents", " ".join(word() for _ in range(25))
    texts = [f"{text}\n{shared}" for text in clean]
    rows = [(i, text, "en", f"s{i % 2}", len(text)) for i, text in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, f"{clean[1][:200]} {item} {clean[2][:200]}", None, "s1", 1), (102, None, None, None, None), (103, "12", "en", "s0", 2)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert set(kept["language identification"]) == {*range(40), 100, 101}
    assert sum(shared in text for text in kept["repeated lines"].values()) == 1
    assert set(range(1, 40)) | {101} <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {101}
    assert set(kept["source mix"]) <= set(kept["benchmark decontamination"]) and {"copies", "taken"} <= set(docs.columns)


@pytest.mark.parametrize("lang", [None, "en"])
def test_pipeline_with_odd_rows(spark, scratch, lang):
    """Null columns, repeated rows, and columns named like results."""
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, lang_pred int, hash int"
    texts = [" ".join(random.Random(i).choices("abcdefghij", k=40)) for i in range(6)]
    rows = [(i, text, lang, None, None, "x", 5, i) for i, text in enumerate(texts)]
    rows += [rows[2], (6, None, None, "s", 1, None, None, None), (None, "no id", None, None, None, None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    assert sorted((r.doc_id, r.text, r.hash) for r in kept.collect()) == sorted((i, texts[i], i) for i in [0, 1, 2, 2, 3, 4, 5])


def test_pipeline_without_documents(spark, scratch):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
