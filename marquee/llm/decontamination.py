"""Find benchmark items in documents, also with other numbers, names or units.

A text becomes a template: numbers, units after numbers, and names inside
sentences turn into typed placeholders, and the other words lose case and
punctuation.  Windows of five template words meet by their hash; a shorter item
is one window, and documents have windows of its length too.  A document
that holds enough of an item's windows is then checked slot by slot: along one
alignment, the same value in the item should always stand for the same value in
the document, as it does in a copied or re-parameterised question.  Windows that
hold another value do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import SPACE, whole_text
from marquee.storage import saved

#: Template words per window, and the share of an item's windows to be found.
WINDOW = 5
LEAST_SHARE = 0.8
#: A window tells something only with so many words beside its placeholders.
LEAST_WORDS = 2
#: The same for an item of one window, which nothing else can confirm.
LEAST_WORDS_ALONE = 4

UNITS = (
    "kilometers kilometres kilograms centimeters centimetres meters metres miles inches feet pounds ounces "
    "grams liters litres gallons hours minutes seconds days weeks months years dollars euros cents percent "
    "km kg cm mm mg ml lb oz mph kmh hrs min sec m g l h s"
).split()

NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
_PUNCTUATION = ".,;:!?\"'()[]{}«»“”„’*%&$#|<>"


def template_words(text: Column, keep_values: bool = False) -> Column:
    """The words of a text as template words.

    With ``keep_values`` a placeholder is followed by the value it replaces;
    the words are otherwise the same, position by position.
    """
    value = "$0" if keep_values else ""
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}0-9,;]\x20\p{Lu})[\p{L}-]*", NAME + value)
    text = F.regexp_replace(text, r"[0-9][0-9.,]*", NUMBER + value)
    unit = f"({NUMBER}[0-9.,]*\\x20?)({'|'.join(UNITS)})(?![\\p{{L}}0-9])"
    text = F.regexp_replace(text, unit, f"$1{UNIT}" + ("$2" if keep_values else ""))
    plain = F.lower(F.translate(text, _PUNCTUATION, ""))
    return F.filter(F.split(plain, f"{SPACE}+"), lambda word: word != "")


def _window_hashes(words: str) -> Column:
    """A hash for each window; a shorter text is one window, an empty one has none."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(1)))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    return F.when(F.size(words) > 0, hashes)


def _is_slot(word: Column) -> Column:
    return word.rlike(f"[{NUMBER}{UNIT}{NAME}]")


def _as_written(text: Column) -> Column:
    """The words behind ``template_words``, with values in place of placeholders."""
    return F.transform(template_words(text, keep_values=True), lambda word: F.translate(word, NUMBER + UNIT + NAME, ""))


def _short_hashes(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Hashes of the documents' windows of the given lengths: ``doc``, ``doc_at`` and ``hash``.

    A window is read as a template, as a template whose first word is no name
    (an item's first word has a capital letter anyway), and as written.
    """
    words = docs.select("doc", template_words(F.col("text")).alias("words"), _as_written(F.col("text")).alias("written"))
    sized = words.withColumn("length", F.explode(F.lit(lengths))).where(F.size("words") >= F.col("length"))
    readings = lambda at: F.array_distinct(
        F.array(
            F.xxhash64(F.slice("words", at, F.col("length"))),
            F.xxhash64(F.concat(F.slice("written", at, F.lit(1)), F.slice("words", at + 1, F.col("length") - 1))),
            F.xxhash64(F.slice("written", at, F.col("length"))),
        )
    )
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return sized.select("doc", F.posexplode(F.transform(starts, readings)).alias("doc_at", "hashes")).select(
        "doc", "doc_at", F.explode("hashes").alias("hash")
    )


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each item's telling windows: ``item``, ``item_at``, ``hash``, the item's ``length`` and their number ``of``.

    The first word of a longer item is left out: inside a document its capital
    letter may make it look like a name.  An item of one window with too few
    words beside its placeholders, such as "What is 12 km?", is searched as
    written: with other values it is ordinary speech.
    """
    text = whole_text(text_col)
    words = items.select(F.col(id_col).alias("item"), template_words(text).alias("words"), _as_written(text).alias("written"))
    windows = words.select("item", "words", "written", F.posexplode(_window_hashes("words")).alias("item_at", "hash"))
    plain = F.size(F.filter(F.slice("words", F.col("item_at") + 1, F.lit(WINDOW)), lambda word: ~_is_slot(word)))
    one_window = F.size("words") <= WINDOW
    tells = plain >= F.least(F.when(one_window, LEAST_WORDS_ALONE).otherwise(LEAST_WORDS), F.size("words"))
    telling = windows.where((tells & (F.col("item_at") > 0)) | (one_window & (plain > 0))).select(
        "item", "item_at", F.when(tells, F.col("hash")).otherwise(F.xxhash64("written")).alias("hash"), F.size("words").alias("length")
    )
    total = telling.groupBy("item").agg(F.count_distinct("item_at").alias("of"))
    return telling.distinct().join(total, "item")


def _consistent(pairs: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Item windows per document whose slots agree with the rest of their alignment.

    Where a value of the item stands for several values, the one in most windows
    holds and the windows with another are left out.
    """
    doc_words = docs.join(pairs.select("doc").distinct(), "doc", "left_semi").select(
        "doc", template_words(F.col("text"), keep_values=True).alias("doc_words")
    )
    item_words = items.select("item", template_words(F.col("text"), keep_values=True).alias("item_words"))
    # Windows compress so well that Spark would take millions of them for a table small enough to broadcast.
    both = pairs.hint("merge").join(doc_words, "doc").join(item_words, "item")
    slots = F.filter(
        F.zip_with(
            F.slice("item_words", F.col("item_at") + 1, F.lit(WINDOW)),
            F.slice("doc_words", F.col("doc_at") + 1, F.lit(WINDOW)),
            lambda theirs, ours: F.struct(theirs.alias("theirs"), ours.alias("ours")),
        ),
        lambda slot: _is_slot(slot.theirs),
    )
    aligned = both.select(
        "doc", "item", "of", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift"), F.explode_outer(slots).alias("slot")
    )
    line = ["doc", "item", "shift"]
    values = aligned.groupBy(*line, "slot.theirs", "slot.ours").agg(F.collect_set("item_at").alias("at"))
    usual = F.max(F.struct(F.size("at").alias("windows"), "ours")).alias("usual")
    clashes = values.groupBy(*line, "theirs").agg(usual, F.collect_list(F.struct("ours", "at")).alias("all")).where(F.size("all") > 1)
    others = F.filter("all", lambda value: value.ours != F.col("usual.ours"))
    odd = clashes.select(*line, F.explode(F.flatten(F.transform(others, lambda value: value["at"]))).alias("item_at"))
    return aligned.join(odd.hint("merge"), [*line, "item_at"], "left_anti")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Documents that hold benchmark items: the id, ``item`` and ``share``.

    ``share`` is the part of the item's windows found with consistent slots.
    Null and empty texts hold nothing.  Items of up to five words are one
    window; an item of placeholders only cannot be told from any other and is
    not searched.  Repeated documents are each found; repeated items count
    once.
    """
    docs = docs.select(F.col(id_col).alias("doc"), whole_text(text_col).alias("text"))
    items = items.select(F.col(item_id_col).alias("item"), whole_text(item_text_col).alias("text")).dropDuplicates(["item"])
    # Stored first, so that Spark broadcasts the windows only at a known small size.
    windows = saved(item_windows(items, "item"))
    hashes = docs.select("doc", template_words(F.col("text")).alias("words")).select(
        "doc", F.posexplode(_window_hashes("words")).alias("doc_at", "hash")
    )
    # At most five values.
    lengths = [row.length for row in windows.where(F.col("length") <= WINDOW).select("length").distinct().collect()]
    if lengths:
        hashes = hashes.unionByName(_short_hashes(docs, lengths))
    hits = saved(hashes.join(windows, "hash").select("doc", "doc_at", "item", "item_at", "of"))
    enough = F.count_distinct("item_at") >= F.max("of") * least_share
    likely = hits.groupBy("doc", "item").agg(enough.alias("enough")).where("enough").drop("enough")
    pairs = saved(hits.join(likely.hint("merge"), ["doc", "item"], "left_semi"))
    share = F.count_distinct("item_at") / F.max("of")
    return (
        _consistent(pairs, docs, items)
        .groupBy("doc", "item")
        .agg(share.alias("share"))
        .where(F.col("share") >= least_share)
        .withColumnRenamed("doc", id_col)
    )
