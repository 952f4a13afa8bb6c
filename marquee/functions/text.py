"""String expressions.

Trimming follows the JVM's ``String.trim``: every character from U+0000 to
U+0020 counts as white space, so tabs, newlines and other control characters
are removed from both ends while inner text and other Unicode stay untouched.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters String.trim removes: U+0000 through U+0020.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c) -> Column:
    """Remove leading and trailing characters U+0000..U+0020."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def is_blank(c) -> Column:
    """True when the text is empty after trimming, as a CSV reader skips it."""
    return strip_control(c) == F.lit("")


def split_genres(c, separator: str = "|") -> Column:
    """Split packed genres into a clean array.

    Pieces are trimmed, empty pieces dropped, order, repeats and case kept;
    null or empty input gives an empty array.
    """
    pattern = "[" + separator + "]" if len(separator) == 1 else separator
    pieces = F.split(F.coalesce(_col(c), F.lit("")), pattern)
    return F.filter(F.transform(pieces, strip_control), lambda g: g != F.lit(""))


def number_text(c) -> Column:
    """A double as the JVM prints it: '5.5', '-1.0', '45.0', 'NaN'."""
    return _col(c).cast("string")
