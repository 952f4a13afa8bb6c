"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)`` and returns one row per document, page
or conversation, or the rows found.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    chat,
    decontamination,
    exact_dedup,
    language_id,
    lattice,
    line_dedup,
    mixing,
    prefix_trie,
    repeats,
    secrets,
    simhash,
    toxicity,
    warc,
)
from marquee.storage import shared_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return exact_dedup.find_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with capped source weights takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each text as ``kind:start:end`` lists, with a digest of the patterned ones."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    names = F.array(*(F.lit(kind) for kind in secrets.KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long")
    patterned = F.filter("spans", lambda s: s.kind != secrets.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(written(patterned), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items as a text list."""
    leaks = decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return leaks.groupBy("doc_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("item")), lambda i: i.cast("string")), ",").alias("items"),
        F.max("share").alias("share"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links and near-duplicate group; the first of a group is kept."""
    found = lattice.near_duplicates(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays of each document."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and report each as it reads back."""
    path = f"{shared_root(spark)}/marquee/archives/{uuid.uuid4().hex}"
    warc.write_archives(_table(spark, folder, "pages"), path)
    back = warc.read_archives(spark, path)
    page = lambda column: F.nullif(F.regexp_extract(column, "<urn:page:(-?[0-9]+)[;>]", 1), F.lit("")).cast("long")
    revisit = F.col("type") == "revisit"
    return back.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(revisit, page("refers_to")).alias("refers_to"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and report each as it reads back from its string."""
    formatted = chat.format_conversations(conversations)
    back = formatted.select(
        "conv_id",
        "formatted",
        chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss")).alias("trained"),
    )
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The trie of beginnings, with characters standing for the tokens saved."""
    return prefix_trie.build_trie(conversations).withColumnRenamed("saved_chars", "saved_tokens")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with digests of all runs and of what stays without them."""
    longest = F.expr("array_sort(runs, (a, b) -> CASE WHEN a.length > b.length THEN -1 WHEN a.length < b.length THEN 1 ELSE 0 END)")
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    found = repeats.find_runs(docs).withColumn("longest", F.get(longest, F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _remainder(divisor: int) -> Column:
    """Which of ``divisor`` folds a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    net = language_id.fit(docs.where(_remainder(5) != 0))
    return language_id.identify(docs, net).withColumn("held_out", _remainder(5) == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").where(_remainder(4) != 2))
    return toxicity.score_texts(docs, model).select(
        "doc_id",
        (_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
