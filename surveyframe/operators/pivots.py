"""Cross-tables: one row per category, one column per value of a pivot key.

When the pivot values are known, every cell is a conditional aggregate in a
single grouped aggregation (one shuffle, partial aggregation on the map
side, no discovery job).  Spark's ``pivot`` would first aggregate by
(row, pivot) and then pivot that, adding a second exchange.  Empty cells are
NULL, never 0, and a NULL row key is its own row.

Pivot values are given as ``{column_name: value}`` so that output columns
have stable, printable names; a list uses the values themselves as names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.functions.numbers import round_half_up

PivotValues = Mapping[str, object] | Sequence[object]


def _named(values: PivotValues) -> list[tuple[str, object]]:
    if isinstance(values, Mapping):
        return list(values.items())
    return [("null" if v is None else str(v), v) for v in values]


def _matches(key: Column, value: object) -> Column:
    return key.isNull() if value is None else key == F.lit(value)


def _rows(rows: str | Sequence[str]) -> list[str]:
    return [rows] if isinstance(rows, str) else list(rows)


def crosstab(
    df: DataFrame,
    rows: str | Sequence[str],
    pivot: str | Column,
    values: PivotValues,
) -> DataFrame:
    """Row counts per row key x pivot value; a zero count is NULL."""
    key = F.col(pivot) if isinstance(pivot, str) else pivot
    cells = [F.nullif(F.count_if(_matches(key, v)), F.lit(0)).alias(name) for name, v in _named(values)]
    return df.groupBy(*_rows(rows)).agg(*cells)


def pivot_aggregate(
    df: DataFrame,
    rows: str | Sequence[str],
    pivot: str | Column,
    values: PivotValues,
    measure: str,
    how: str,
) -> DataFrame:
    """One aggregate of ``measure`` per row key x pivot value.

    ``how`` is ``max``, ``min``, ``mean`` or ``rounded_mean`` (half away from
    zero).  A cell with no non-NULL value is NULL.
    """
    key = F.col(pivot) if isinstance(pivot, str) else pivot
    cells = []
    for name, v in _named(values):
        picked = F.when(_matches(key, v), F.col(measure))
        if how == "max":
            cell = F.max(picked)
        elif how == "min":
            cell = F.min(picked)
        elif how == "mean":
            cell = F.avg(picked)
        elif how == "rounded_mean":
            cell = round_half_up(F.avg(picked))
        else:
            raise ValueError(f"unknown aggregate {how!r}")
        cells.append(cell.alias(name))
    return df.groupBy(*_rows(rows)).agg(*cells)


def crosstab_discovered(df: DataFrame, rows: str | Sequence[str], pivot: str) -> DataFrame:
    """Row counts with one column per value the data holds (sorted; NULL -> ``null``).

    The values are found by a distinct job over the pivot column before the
    cross-table runs, so the result schema depends on the data.
    """
    return df.groupBy(*_rows(rows)).pivot(pivot).count()
