"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a share of all words.  Its documents are taken
``target / source size`` times on average; the whole part of that rate is the
same for every document, and the fraction is rounded dependently: two
documents meet, and chance moves probability from one to the other until one
of them is settled at zero or one more copy.  The other carries what is left
to its next pair, so the sum of the probabilities never changes.

Pairs are made between documents of similar size, which keeps the number of
words close to the target.  Blocks of a bounded number of documents are
reduced in parallel, and the one open document of each block goes on to the
next level, until each source has one left.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import WORD, whole_text, with_results
from marquee.operators.ranking import global_positions
from marquee.storage import saved

#: Documents that one block settles on average.
BLOCK_DOCS = 128
#: Most copies of a document, and so of a source, in the mix.
MAX_COPIES = 3
_OPEN = "struct<id:bigint,size:bigint,p:double,mark:bigint>"


def source_targets(sizes: DataFrame, max_copies: int = MAX_COPIES, cycle: int = 3) -> DataFrame:
    """Target words per source.

    ``sizes`` has ``source`` and ``source_size``.  In code-point order, null
    last, sources weigh 1 to ``cycle``, repeating, and share the total of all
    sizes.  A target stops at ``max_copies`` times its source's size; what is
    over is shared again by weight among the others until none is above.
    """
    ordered = global_positions(sizes, (F.col("source").asc_nulls_last(),))
    weighed = saved(
        ordered.select(
            "source",
            "source_size",
            (F.pmod(F.col("position") - 1, F.lit(cycle)) + 1).cast("double").alias("weight"),
        )
    )
    cap = F.col("source_size") * F.lit(float(max_copies))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, below = 0.0, -1
    while True:
        # Sources whose share at this level reaches their cap leave the sharing.
        full = F.col("weight") * F.lit(level) >= cap
        free, capped, n_full = weighed.agg(
            F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, cap)), F.count_if(full)
        ).first()
        if not free or n_full == below:
            break
        level, below = (total - (capped or 0.0)) / free, n_full
    share = F.col("weight") * F.lit(level)
    return weighed.select("source", "source_size", F.least(share, cap).alias("target"))


def _chance(*parts: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _meet(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Whether ``a`` settles, at how many copies, and what the other one carries."""
    both = a.p + b.p
    u = _chance(a.mark, b.mark)
    low = both < 1.0
    # Below one, the loser settles at zero; otherwise the winner settles at one.
    a_settles = F.when(low, u * both >= a.p).otherwise(u * (2.0 - both) < 1.0 - b.p)
    return a_settles, F.when(low, 0).otherwise(1), F.when(low, both).otherwise(both - 1.0)


def _fold(state: Column, item: Column) -> Column:
    a_settles, copies, rest = _meet(state.open, item)
    settled = F.when(a_settles, state.open.id).otherwise(item.id)
    other = F.when(a_settles, item).otherwise(state.open)
    carried = F.struct(other.id.alias("id"), other.size.alias("size"), rest.alias("p"), other.mark.alias("mark"))
    done = F.concat(state.done, F.array(F.struct(settled.alias("id"), copies.alias("extra"))))
    return F.struct(done.alias("done"), carried.alias("open"))


def _reduce_blocks(opened: DataFrame, keys: list[str]) -> DataFrame:
    """Settle all but one document of each block, the largest first."""
    item = F.struct("id", "size", "p", "mark")
    order = F.struct((-F.col("size")).alias("rank"), "mark", item.alias("doc"))
    blocks = opened.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(order)), lambda x: x.doc).alias("docs"))
    start = F.struct(
        F.array().cast("array<struct<id:bigint,extra:int>>").alias("done"),
        F.element_at("docs", 1).cast(_OPEN).alias("open"),
    )
    rest = F.slice("docs", F.lit(2), F.size("docs"))
    return blocks.select("source", F.aggregate(rest, start, _fold).alias("state"))


def round_copies(rated: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Zero or one extra copy for each document whose rate has a fraction.

    ``rated`` has ``id``, ``source``, ``size`` and ``p``, the fraction, equal
    within a source.  Returns ``id`` and ``extra``.  The same rows give the
    same result, however they are partitioned.
    """
    band = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    opened = saved(rated.withColumn("mark", F.xxhash64("id", "size")).withColumn("band", band))
    crowd = opened.groupBy(F.col("source").alias("name"), F.col("band").alias("of_band")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_docs)).alias("blocks")
    )
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("band") == F.col("of_band"))
    placed = opened.join(crowd, same).withColumn("block", F.pmod("mark", "blocks"))
    level = saved(_reduce_blocks(placed, ["source", "band", "block"]))
    settled = level.select(F.inline("state.done"))
    most = level.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    while most > 1:
        # Each source needs at most this many blocks to settle its open documents.
        groups = math.ceil(most / block_docs)
        residuals = level.select("source", "state.open.*").withColumn(
            "block", F.pmod(F.xxhash64("mark", F.lit(most)), F.lit(groups))
        )
        level = saved(_reduce_blocks(residuals, ["source", "block"]))
        settled = settled.unionByName(level.select(F.inline("state.done")))
        most = level.groupBy("source").count().agg(F.max("count")).first()[0]
    last = level.select("state.open.id", (_chance("state.open.mark") < F.col("state.open.p")).cast("int").alias("extra"))
    return settled.unionByName(last)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_copies: int = MAX_COPIES,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """How often the mix takes each document.

    Returns the id, ``source``, ``size`` (words of the text; null text has
    none), ``source_size``, ``target`` (words that the source shall give),
    ``copies`` (0 to ``max_copies``) and ``taken`` (copies times size).
    Documents without words are never taken.  A null source is a source of its
    own.  Ids must be unique; rows that repeat an id each get the copies drawn
    for that id.
    """
    sized = saved(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
        )
    )
    totals = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_copies)
    totals = saved(totals.withColumnRenamed("source", "name"))
    rate = F.when(F.col("size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies))))
    rated = sized.join(totals, sized.source.eqNullSafe(totals.name)).drop("name").withColumn(
        "rate", F.coalesce(rate, F.lit(0.0))
    )
    fraction = F.col("rate") - F.floor("rate")
    extra = round_copies(rated.where(fraction > 0).select("id", "source", "size", fraction.alias("p")), block_docs)
    extra = extra.groupBy("id").agg(F.max("extra").alias("extra"))
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return (
        with_results(rated, extra, "id")
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col),
            F.col("source").alias(source_col),
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )
