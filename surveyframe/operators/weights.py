"""Calibrating weights so that totals per category come out as known.

Each row's weight is multiplied by one factor per category value it has.  The factors
that bring every category to its target are those that minimise a convex function,
whose slope is the difference between the weighted totals and the targets.  Newton's
method finds them in a few steps; each step takes the sums over pairs of category
values from a small table of counted cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.operators.regression import pair_sums

# If so many steps do not halve the largest relative misfit, no factors meet the targets:
# near a solution each step multiplies the misfit by less than a half.
PATIENCE = 8


def factor_column(margins: Sequence[str], logs: dict[tuple[int, str], float]) -> Column:
    """The product of the factors of a row's category values (given as logarithms)."""
    total = F.lit(0.0)
    for i, margin in enumerate(margins):
        pairs = [F.lit(x) for (m, value), log in logs.items() if m == i for x in (value, log)]
        total = total + F.element_at(F.create_map(*pairs), F.col(margin))
    return F.exp(total)


def calibrate(
    cells: DataFrame, margins: Sequence[str], weight: str, target: str, tolerance: float = 1e-9
) -> dict[tuple[int, str], float]:
    """Logarithms of the factors per (margin position, value) that meet the targets.

    ``cells`` has one row per combination of the text columns ``margins`` with the sums
    ``weight`` (to be changed) and ``target`` (to be met); pass a written table, as each
    step reads it.  For every value of every margin the changed weights then sum to the
    sum of ``target`` within ``tolerance``, relative.  Raises ValueError if no positive
    factors do.  The driver holds one number per pair of category values.
    """
    goals = {
        (r.pair[0], r[margins[r.pair[0]]]): r.target
        for r in pair_sums(cells, margins, {"target": F.col(target)}).where(F.size("pair") == 1).collect()
    }
    if not goals:
        return {}
    place = {key: i for i, key in enumerate(sorted(goals))}
    goal = np.array([goals[key] for key in place])

    def sums(logs: np.ndarray) -> tuple[np.ndarray, float]:
        """Changed weights summed over each pair of values (singles on the diagonal), and in all."""
        changed = F.col(weight) * factor_column(margins, dict(zip(place, logs.tolist())))
        table, total = np.zeros((len(place), len(place))), 0.0
        for r in pair_sums(cells, margins, {"w": changed}).collect():
            at = [place[i, r[margins[i]]] for i in r.pair]
            if at:
                table[at[0], at[-1]] = table[at[-1], at[0]] = r.w
            else:
                total = r.w
        return table, total

    # Start with all weights scaled alike.  Far from the solution a full step may overshoot: halve it then.
    logs = np.zeros(len(place))
    table, total = sums(logs)
    if total > 0:
        logs = logs + math.log(goal.sum() / len(margins) / total) / len(margins)
        table, total = sums(logs)
    height, misfits = total - goal @ logs, []
    while len(misfits) <= PATIENCE or misfits[-1] < misfits[-1 - PATIENCE] / 2:
        off = np.diag(table) - goal
        misfits.append(np.max(np.abs(off) / goal))
        if misfits[-1] <= tolerance:
            return dict(zip(place, logs.tolist()))
        step = -np.linalg.lstsq(table, off, rcond=1e-12)[0]
        step = step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-300))
        slope = off @ step
        for _ in range(30):
            new_table, new_total = sums(logs + step)
            new_height = new_total - goal @ (logs + step)
            if new_height <= height + 1e-4 * slope + 1e-12 * abs(height):
                break
            step, slope = step / 2, slope / 2
        else:
            break
        logs, table, height = logs + step, new_table, new_height
    raise ValueError("no positive weights meet the targets of all margins")
