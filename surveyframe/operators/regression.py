"""Least squares on category indicators, from one table of sums.

With a handful of code columns as regressors, everything a least-squares fit needs is
in the sums over each value and each pair of values of these columns.  Spark takes
those sums in one pass over the rows (``pair_sums``); what reaches the driver grows
with the number of distinct category values, not with the rows.

The normal equations are solved in exact integer arithmetic.  An indicator is dropped
exactly when the earlier ones determine it, so no tolerance decides which coefficients
the data determine, and the choice of a baseline category cannot matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_sums(df: DataFrame, factors: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures`` over each pair of values of two ``factors``, each single value, and all rows.

    Output: ``pair`` (the positions in ``factors`` that a row is about: none, one or two),
    the factor columns (NULL where not in the pair) and the sums.  The rows are summed per
    combination of all factors first; only those sums are expanded.
    """
    cells = df.groupBy(*factors).agg(*[F.sum(m).alias(name) for name, m in measures.items()])
    sets = [[], *[[f] for f in factors], *[list(p) for p in combinations(factors, 2)]]
    out = cells.groupingSets([[F.col(f) for f in s] for s in sets], *factors).agg(
        F.array_compact(F.array(*[F.when(F.grouping(f) == 0, i) for i, f in enumerate(factors)])).alias("pair"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return out.select("pair", *factors, *measures)


class Coefficient(NamedTuple):
    """One fitted coefficient; None where the data do not determine it."""

    estimate: float | None
    std_error: float | None


def sweep(matrix: list[list[int]], columns: Sequence[int], scale: int = 1) -> tuple[list[list[int]], int, int]:
    """Sweep ``columns`` out of a symmetric, non-negative definite integer matrix.

    Fraction-free: entries stay integers, and entry / scale is what the swept columns leave
    unexplained of it.  A column with nothing left depends on earlier ones and is skipped.
    Returns the matrix of the other columns, its scale and the number of independent columns.
    """
    rows, swept = [list(r) for r in matrix], 0
    left = list(range(len(rows)))
    for p in columns:
        pivot, across = rows[p][p], rows[p]
        left.remove(p)
        if pivot == 0:
            continue
        for i in left:
            row, factor = rows[i], rows[i][p]
            for j in left:
                row[j] = (pivot * row[j] - factor * across[j]) // scale
        scale, swept = pivot, swept + 1
    return [[rows[i][j] for j in left] for i in left], scale, swept


def least_squares(products: list[list[int]], n_wanted: int, n_rows: int) -> list[Coefficient]:
    """The last ``n_wanted`` regressors' coefficients with their classical standard errors.

    ``products`` holds the sums of products of every two regressors, the response last.
    """
    first = len(products) - 1 - n_wanted
    rest, scale, controls = sweep(products, range(first))
    [[residual]], residual_scale, wanted = sweep(rest, range(n_wanted), scale)
    freedom = n_rows - controls - wanted
    found = []
    for w in range(n_wanted):
        [[own, shared], _], own_scale, _ = sweep(rest, [v for v in range(n_wanted) if v != w], scale)
        if own == 0:
            found.append(Coefficient(None, None))
            continue
        error = (residual * own_scale / (residual_scale * freedom * own)) ** 0.5 if freedom else None
        found.append(Coefficient(shared / own, error))
    return found
