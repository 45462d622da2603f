"""Schema-agnostic DataFrame operators.

Each takes column names (and ``Column`` predicates) and returns a lazy
DataFrame; none collects, prints or caches.  ``by`` is zero or more columns.
"""

from surveyframe.operators.frequencies import frequency, labelled_share, share, top_k
from surveyframe.operators.outliers import sigma_bounds, trim, upper_outliers
from surveyframe.operators.pivots import crosstab, crosstab_discovered, pivot_aggregate
from surveyframe.operators.prepare import Lookup, cohort, enrich, where_all
from surveyframe.operators.stats import approx_quartiles, describe, group_stats, summary

__all__ = [
    "frequency",
    "labelled_share",
    "share",
    "top_k",
    "sigma_bounds",
    "trim",
    "upper_outliers",
    "crosstab",
    "crosstab_discovered",
    "pivot_aggregate",
    "Lookup",
    "cohort",
    "enrich",
    "where_all",
    "approx_quartiles",
    "describe",
    "group_stats",
    "summary",
]
