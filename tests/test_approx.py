"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from compare import duck_connection

from surveyframe.plans.extended import distinct_persons_by_province_approx, income_quartiles_approx
from surveyframe.plans.inputs import GEO4_SQL, GEO_SQL


def test_quartiles_rank_error(spark, sf001):
    got = {r.etnia: r for r in income_quartiles_approx(spark, sf001).collect()}
    con = duck_connection(sf001)
    values = {}
    for etnia, v in con.execute(
        f"WITH {GEO4_SQL} SELECT etnia, ingreso_laboral FROM geo4 WHERE ingreso_laboral IS NOT NULL"
    ).fetchall():
        values.setdefault(etnia, []).append(v)
    assert set(got) == set(values)
    for etnia, vals in values.items():
        ordered = sorted(vals)
        n = len(ordered)
        row = got[etnia]
        assert row.n == n
        allowed = math.ceil(n / 10000)
        for p, q in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
            assert ranks, f"{q} does not occur in {etnia}"
            lo, hi = ranks[0], ranks[-1]
            distance = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank), abs(hi - exact_rank))
            assert distance <= allowed


def test_distinct_ids_within_five_percent(spark, sf001):
    got = {r.nomProvincia: r for r in distinct_persons_by_province_approx(spark, sf001).collect()}
    con = duck_connection(sf001)
    exact = dict(
        ((name, (rows, ids)) for name, rows, ids in con.execute(
            f"WITH {GEO_SQL} SELECT nomProvincia, count(*), count(DISTINCT id) FROM geo GROUP BY 1"
        ).fetchall())
    )
    assert set(got) == set(exact)
    for name, (rows, ids) in exact.items():
        assert got[name].n_rows == rows
        allowed = 1 if ids < 20 else 0.05 * ids
        assert abs(got[name].approx_ids - ids) <= allowed
