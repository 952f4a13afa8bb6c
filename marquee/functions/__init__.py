"""Column expressions shared by the operators."""

from marquee.functions.text import (
    CONTROL_CHARS,
    is_blank,
    number_text,
    split_genres,
    strip_control,
)
from marquee.functions.time import day_number, rated_year, year_index

__all__ = [
    "CONTROL_CHARS",
    "day_number",
    "is_blank",
    "number_text",
    "rated_year",
    "split_genres",
    "strip_control",
    "year_index",
]
