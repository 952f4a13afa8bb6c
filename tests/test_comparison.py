"""The row comparison used by the SQL tests catches real differences."""

from __future__ import annotations

from tests.comparison import diff


def test_equal_up_to_last_bits_and_order():
    a = [(1, "x", 3.4902343750000004), (2, "y", float("nan")), (2, "y", 1.0)]
    b = [(2, "y", 1.0), (1, "x", 3.4902343749999996), (2, "y", float("nan"))]
    assert diff(a, b) is None


def test_detects_changed_value_missing_row_and_repeats():
    base = [(1, "x", 2.5), (2, "y", 4.0)]
    assert diff([(1, "x", 2.5000001), (2, "y", 4.0)], base) is not None
    assert diff([(1, "x", 2.5)], base) is not None
    assert diff(base + [(2, "y", 4.0)], base) is not None
    assert diff([(1, "x", 2.5), (3, "y", 4.0)], base) is not None
    assert diff([(1, ["a", "b"], 1.0)], [(1, ("a", "b"), 1.0)]) is None
    assert diff([(1, ["a", "b"], 1.0)], [(1, ("b", "a"), 1.0)]) is not None
