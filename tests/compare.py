"""Compare a Spark result with DuckDB's answer to the same question.

Rows are compared as multisets.  Doubles are compared to a relative 1e-9
(two engines add floating-point numbers in different orders); everything
else must be equal.  Column names and types must match too.
"""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import duckdb

SURVEY_TABLES = ["persons", "provinces", "cantons", "survey_lines", "lookup_lines"]

SPARK_TO_DUCK = {
    "IntegerType()": "INTEGER",
    "LongType()": "BIGINT",
    "DoubleType()": "DOUBLE",
    "StringType()": "VARCHAR",
    "BooleanType()": "BOOLEAN",
    "DecimalType(26,0)": "DECIMAL(26,0)",
}


def duck_connection(base_dir: str, tables=SURVEY_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    return cols, types, cur.fetchall()


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", str(value))
    if isinstance(value, float):
        return ("num", value)
    if value is None:
        return ("null",)
    return ("val", value)


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "null":
            out.append((0, ""))
        elif v[0] == "num":
            out.append((1, f"{round(v[1], 6):.6f}"))
        else:
            out.append((2, repr(v[1])))
    return out


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, check_types: bool = True) -> int:
    """Assert the Spark DataFrame equals DuckDB's result; return the row count."""
    d_cols, d_types, d_rows = duck_rows(con, sql)
    assert df.columns == d_cols, f"columns differ: {df.columns} vs {d_cols}"
    if check_types:
        s_types = [SPARK_TO_DUCK.get(str(f.dataType), str(f.dataType)) for f in df.schema.fields]
        assert s_types == d_types, f"types differ: {s_types} vs {d_types}"
    s_rows = sorted(([_norm(v) for v in r] for r in df.collect()), key=_sort_key)
    d_rows = sorted(([_norm(v) for v in r] for r in d_rows), key=_sort_key)
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ: {a} vs {b}"
    return len(s_rows)


def most_exchanges(df) -> int:
    """How many times rows are shuffled at most on their way from a scan to the result, small broadcast sides apart."""
    above, most = [], 0
    for row in df._jdf.queryExecution().executedPlan().toString().splitlines():
        name = row.lstrip(" :+-")
        depth = len(row) - len(name)
        above = [(d, n) for d, n in above if d < depth] + [(depth, name.split(" ")[0])]
        names = [n for _, n in above]
        if "BroadcastExchange" not in names:
            most = max(most, names.count("Exchange"))
    return most
