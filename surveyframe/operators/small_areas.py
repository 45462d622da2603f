"""Means for small groups of rows that lean on the other groups of their kind.

The mean of a few rows is mostly chance, and a place without rows has none.  Each
place's own mean is therefore drawn towards the common mean of all places, the more so
the fewer rows it has and the less the places differ from each other beyond chance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leaning_means(n: np.ndarray, mean: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Estimates for places with ``n`` rows, their ``mean`` and summed squared deviations from it.

    The variance between places is the smallest one, from 0 up, under which the places'
    means spread no more than expected.  That spread falls ever more slowly as the
    variance grows, so Newton's steps from 0 never go past the solution.  All estimates
    are NaN if the rows within places do not vary.
    """
    some = n > 0
    places, rows = int(some.sum()), int(n.sum())
    if rows == places or squares[some].sum() == 0:
        return np.full(len(n), np.nan)
    own, noise = mean[some], squares[some].sum() / (rows - places) / n[some]
    between = 0.0
    while True:
        weight = 1 / (between + noise)
        common = weight @ own / weight.sum()
        off = (own - common) ** 2
        excess = weight @ off - (places - 1)
        if places == 1 or excess <= 0:
            break
        further = between + excess / (weight**2 @ off)
        if further == between:
            break
        between = further
    out = np.full(len(n), common)
    out[some] += (own - common) * between / (between + noise)
    return out


def small_area_means(df: DataFrame, value: str, by: str, area: str, areas: DataFrame, groups: list[str]) -> DataFrame:
    """``by``, ``area``, n, mean and estimate for every group in ``groups`` and every row of ``areas``.

    ``areas`` lists each area once in its column ``area``.  Groups without a value in any
    listed area give no rows.  One Python call per group sees one row per area.
    """
    own = df.where(F.col(value).isNotNull()).groupBy(by, area).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), (F.var_pop(value) * F.count(F.lit(1))).alias("squares")
    )
    grid = areas.select(area, F.explode(F.array(*[F.lit(g) for g in groups])).alias(by))
    cells = grid.join(own, [by, area], "left").fillna(0, ["n"]).select(by, area, "n", "mean", "squares")

    def estimate(cells: pd.DataFrame) -> pd.DataFrame:
        if not cells["n"].any():
            return cells.iloc[:0].drop(columns="squares").assign(estimate=0.0)
        numbers = (cells[c].to_numpy(float) for c in ("n", "mean", "squares"))
        return cells.drop(columns="squares").assign(estimate=leaning_means(*numbers))

    schema = cells.drop("squares").withColumn("estimate", F.lit(None).cast("double")).schema
    return cells.groupBy(by).applyInPandas(estimate, schema)
