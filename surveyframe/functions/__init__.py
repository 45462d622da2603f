"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and inside whole-stage code generation; none is a Python UDF.
"""

from surveyframe.functions.numbers import (
    percent,
    percent_label,
    round_half_up,
    widened,
)

__all__ = [
    "percent",
    "percent_label",
    "round_half_up",
    "widened",
]
