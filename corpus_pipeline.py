"""Clean a document corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and works on everything that the
stage before kept.  Results are written as Parquet and read again in between,
so a lost executor never repeats finished stages.

Rows that repeat an id are one document and stay or go together.  Rows without an
id cannot be told apart and leave on the way.  Extra columns are kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontamination, language_id, line_dedup, mixing, simhash
from marquee.storage import shared_root

#: Languages are rejected only where the network is less sure than this.
LEAST_CONFIDENCE = 0.3


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a recognisable language.

    Documents without a language label get the predicted one.  Where no document
    has a label, there is no language to tell and all stay.
    """
    net = language_id.fit(docs)
    if net is None:
        return docs
    found = language_id.identify(docs, net).where(
        (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_CONFIDENCE)
    )
    found = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.min("lang_pred").alias("lang_pred"))
    lang = F.coalesce(docs["lang"], found["lang_pred"]).alias("lang")
    return docs.join(found, docs["doc_id"] == found["found_id"]).select(
        *(lang if name == "lang" else docs[name] for name in docs.columns)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that many documents repeat in one of them only."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    first = simhash.near_duplicates(docs).where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, with the number of copies that it takes of each.

    Columns that carry the name of a result are replaced.
    """
    mixed = mixing.mix_sources(docs).where("copies > 0").drop("source").dropDuplicates(["doc_id"])
    return docs.drop(*(name for name in mixed.columns if name != "doc_id")).join(mixed, "doc_id")


STAGES = [
    ("language identification", identify_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    root = f"{shared_root(spark)}/marquee/pipelines/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
