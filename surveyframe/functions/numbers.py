"""Rounding, percentages and printable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, scale: int = 0) -> Column:
    """Round half away from zero (2.5 -> 3.0, 0.125 -> 0.13).

    Spark's ``round`` works on the decimal form of a double, which is what a
    reader expects; Python's banker's rounding would give 2 and 0.12.
    An integer input stays an integer.
    """
    return F.round(value, scale)


def widened(value: Column) -> Column:
    """Cast an integer measure to 64 bits before arithmetic that may overflow."""
    return value.cast("long")


def percent(hits: Column, total: Column) -> Column:
    """``100 * hits / total`` as a double; NULL (not an error) for a zero total.

    One division at the end keeps exact halves exact: 23 of 160 is 14.375.
    """
    return F.try_divide(hits.cast("double") * F.lit(100.0), total.cast("double"))


def percent_label(pct: Column, label: Column) -> Column:
    """Print ``pct`` rounded half up to two decimals, then ``'% '`` and ``label``.

    A NULL percentage gives a NULL label instead of Java's ``"nu%"``.
    """
    return F.when(
        pct.isNotNull(),
        F.format_string("%.2f%% %s", round_half_up(pct, 2), label),
    )
