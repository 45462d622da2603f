"""Builders of the DuckDB statements that cross-check the analyses.

The statements say the same thing as the Spark plans in plain SQL over the
tables registered under their names; the test suite compares both answers.
"""

from __future__ import annotations

from collections.abc import Mapping


def group_cells(groups: Mapping[str, str], agg: str, nullif_zero: bool = False, quoted: bool = False) -> str:
    """One ``agg FILTER (WHERE etnia = label) AS name`` cell per group (NULL for 0 if asked)."""
    cells = []
    for name, label in groups.items():
        cell = f"{agg} FILTER (WHERE etnia = '{label}')"
        alias = f'"{name}"' if quoted else name
        cells.append(f"NULLIF({cell}, 0) AS {alias}" if nullif_zero else f"{cell} AS {alias}")
    return ", ".join(cells)


def labelled_share_sql(ctes: str, source: str, condition: str, where: str = "TRUE", label: bool = True) -> str:
    """Per group: 100 * rows meeting ``condition`` / rows, and its printed label."""
    pct = f"CAST(count(*) FILTER (WHERE {condition}) AS DOUBLE) * 100 / count(*)"
    shown = ", printf('%.2f%% %s', CAST(CAST(pct AS VARCHAR) AS DECIMAL(18, 2)), etnia) AS label" if label else ""
    return (
        f"WITH {ctes}, s AS (SELECT etnia, {pct} AS pct FROM {source} WHERE {where} GROUP BY etnia) "
        f"SELECT etnia, pct{shown} FROM s"
    )
