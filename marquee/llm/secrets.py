"""Find credentials in texts by their form and by their entropy.

Three patterns find secrets that look like what they are: assignments to a
password-like name, access key ids, and long hexadecimal strings.  Other
secrets are only recognised by their randomness: for each long token, the
Shannon entropy of a window sliding over it is updated from the counts of the
one character that enters and the one that leaves, and compared with the
threshold of the token's character class.  Tokens on an allow list (plain
words, plain numbers, placeholders, links) are suppressed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import whole_text

#: A password-like name, a colon or equals sign, and the value as group 2.
#: The look-ahead only saves trying every name at every character.
ASSIGNMENT = (
    r"(?i:(?=[psta])(password|passwd|secret|token|api_?key))"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Least window entropy in bits per character, by the characters a token uses.
CLASSES = (
    (r"^[0-9A-Fa-f-]+$", 3.0),
    (r"^[A-Za-z0-9]+$", 3.5),
    (r"^[A-Za-z0-9+/_-]+$", 3.6),
)
#: Tokens that are never secrets: no digit or no letter at all, words and
#: numbers joined by separators, and placeholders.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"^(?=[A-Za-z0-9])(?!.*(?:[+]|[A-Za-z][0-9]|[0-9][A-Za-z]))",
    r"(?i)example|sample|placeholder|changeme|xxxxx|12345678",
)
WINDOW = 20
#: Characters of a token over which a window slides before the next piece starts.
PIECE = 100
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, holds: Callable[[Column], Column]) -> Column:
    """Start and end of each match that ``holds``, in code points.

    The text between matches gives each match its place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))

    def step(state: Column, piece: Column) -> Column:
        start = state.at + piece.gap
        end = start + F.coalesce(F.length(piece.match), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.when(piece.match.isNotNull() & holds(piece.match), F.concat(state.spans, F.array(span)))
        return F.struct(end.alias("at"), spans.otherwise(state.spans).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda state: state.spans)).otherwise(
        F.array().cast(_SPANS)
    )


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def _c_log_c(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(token: Column, width: int = WINDOW) -> Column:
    """The highest entropy of any ``width`` neighbouring characters.

    With counts ``c`` the entropy is ``log2(width) - sum(c * log2(c)) / width``;
    only the terms of the entering and the leaving character change in a step.
    Tokens shorter than the window have entropy 0.
    """
    return F.array_max(F.transform(_pieces(token, width), lambda piece: _piece_entropy(piece, width)))


def _pieces(token: Column, width: int) -> Column:
    """Overlapping pieces of which one holds each window, so work grows with the length and not faster."""
    return F.regexp_extract_all(token, F.lit(f"(?=(.{{1,{PIECE + width - 1}}})).{{1,{PIECE}}}"), F.lit(1))


def _piece_entropy(token: Column, width: int) -> Column:
    def step(state: Column, i: Column) -> Column:
        leaving = F.when(i > width, F.substring(token, i - width, F.lit(1))).otherwise(F.lit(""))
        before = F.substring(token, F.greatest(i - width, F.lit(1)), F.least(i - 1, F.lit(width)))
        stay = F.when(i > width, F.substring(before, F.lit(2), F.lit(width - 1))).otherwise(before)
        out = F.when(i > width, _count(before, leaving)).otherwise(0)
        come = _count(stay, F.substring(token, i, F.lit(1)))
        total = state.total - _c_log_c(out) + _c_log_c(out - 1) - _c_log_c(come) + _c_log_c(come + 1)
        return F.struct(total.alias("total"), F.when(i >= width, F.least(state.least, total)).otherwise(state.least).alias("least"))

    flat = width * F.log2(F.lit(float(width)))
    start = F.struct(F.lit(0.0).alias("total"), flat.alias("least"))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(token)), start, step, lambda state: F.log2(F.lit(float(width))) - state.least / width
    )


def _is_random(token: Column) -> Column:
    """Not allowed, and random enough for its character class."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(token.rlike(pattern), F.lit(bits)).otherwise(least)
    # The first random window settles it.
    random = F.exists(_pieces(token, WINDOW), lambda piece: _piece_entropy(piece, WINDOW) >= least)
    return F.when(allowed, F.lit(False)).otherwise(random)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text: the id and ``spans``, an array by start.

    A span has ``start`` and ``end`` in code points, end exclusive, and
    ``kind``, the position in ``KINDS``.  Matches of one kind never overlap.
    Random tokens are reported where no other kind found anything.  Null texts
    count as empty; every row gives one row.  Tokens may be of any length, such
    as an image written into a page.
    """
    text = F.col("text")
    any_match = lambda match: F.lit(True)
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 6
    found = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).select(
        "id",
        F.concat(
            _spans(text, ASSIGNMENT, "assign", long_value),
            _spans(text, ACCESS_KEY, "access", any_match),
            _spans(text, HEXADECIMAL, "hex", any_match),
        ).alias("known"),
        _spans(text, CANDIDATE, "entropy", _is_random).alias("random"),
    )
    new = F.filter("random", lambda r: ~F.exists("known", lambda k: (k.start < r.end) & (r.start < k.end)))
    return found.select(F.col("id").alias(id_col), F.sort_array(F.concat("known", new)).alias("spans"))
