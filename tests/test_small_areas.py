"""Estimates for places with few persons, and labour force totals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveyframe.operators.small_areas import leaning_means
from surveyframe.plans import estimates, extended
from surveyframe.plans.inputs import SurveyInputs

MESTIZO, WHITE, INDIGENOUS, MONTUBIO = "6 - Mestizo", "7 - Blanco", "1 - Indígena", "5 - Montubio"


def by_bisection(incomes: list[list[float]]) -> list[float]:
    """The same estimates, the variance between places found by halving an interval."""
    some = [np.array(x, dtype=float) for x in incomes if x]
    rows, k = sum(map(len, some)), len(some)
    noise = sum(((x - x.mean()) ** 2).sum() for x in some) / (rows - k) / np.array([len(x) for x in some])
    own = np.array([x.mean() for x in some])

    def fit(a):
        common = (own / (a + noise)).sum() / (1 / (a + noise)).sum()
        return common, ((own - common) ** 2 / (a + noise)).sum()

    low, high = 0.0, 1e12
    for _ in range(300):
        middle = (low + high) / 2
        low, high = (low, middle) if fit(middle)[1] <= k - 1 else (middle, high)
    common = fit(high)[0]
    leaning = iter(common + (own - common) * high / (high + noise))
    return [next(leaning) if x else common for x in incomes]


@pytest.mark.parametrize("spread", [0, 3, 50, 5000])
def test_leaning_means_equal_bisection(spread):
    rng = np.random.default_rng(spread)
    incomes = [list(rng.normal(500 + spread * rng.normal(), 20, n)) for n in rng.integers(0, 9, 40)]
    n = np.array([len(x) for x in incomes])
    mean = np.array([np.mean(x) if x else np.nan for x in incomes])
    squares = np.array([((np.array(x) - np.mean(x)) ** 2).sum() if x else np.nan for x in incomes])
    assert leaning_means(n, mean, squares) == pytest.approx(by_bisection(incomes), rel=1e-7)


def test_cantons_of_each_group(spark):
    # made-up incomes: a group in two cantons, one in a single canton, one without variation, one in no listed canton
    incomes = {MESTIZO: {101: [100, 300], 102: [900, 1000, 1100]}, WHITE: {102: [10, 20]}, INDIGENOUS: {101: [5, 5], 102: [7]}, MONTUBIO: {999: [1, 2]}}
    rows = [(g, c, x) for g, places in incomes.items() for c, xs in places.items() for x in xs]
    rows += [(MESTIZO, 101, None), (MESTIZO, 103, 999999), (MESTIZO, 999, 50), ("8 - Otro", 101, 5)]
    cantons = spark.createDataFrame([(101, "a"), (102, "b"), (102, "B"), (103, "c")], "codigoCanton int, nomCanton string")
    persons = spark.createDataFrame(rows, "etnia string, canton int, ingreso_laboral int")
    out = estimates.canton_group_income_estimates(SurveyInputs(spark, persons=persons, cantons=cantons)).collect()
    found = {(r.etnia, r.canton): (r.n_income, r.direct_mean, r.estimate) for r in out}
    assert len(out) == len(found) == 9
    expected = by_bisection([[100, 300], [900, 1000, 1100], []])
    assert [found[MESTIZO, c][:2] for c in (101, 102, 103)] == [(2, 200), (3, 1000), (0, None)]
    assert [found[MESTIZO, c][2] for c in (101, 102, 103)] == pytest.approx(expected)
    assert [found[WHITE, c] for c in (101, 102, 103)] == [(0, None, 15), (2, 15, 15), (0, None, 15)]
    assert [found[INDIGENOUS, c] for c in (101, 102, 103)] == [(2, 5, None), (1, 7, None), (0, None, None)]


def test_cantons_of_the_survey(spark, sf0001):
    inp = SurveyInputs(spark, sf0001)
    out = estimates.canton_group_income_estimates(inp).toPandas()
    persons = inp.persons.where(estimates.reported()).select("etnia", "canton", "ingreso_laboral").toPandas()
    for group, rows in out.groupby("etnia"):
        own = persons[persons.etnia == group].groupby("canton").ingreso_laboral.apply(list)
        assert rows.estimate.to_numpy() == pytest.approx(by_bisection([own.get(c, []) for c in rows.canton]), rel=1e-7)


def test_labour_force_adds_up(spark, sf0001):
    inp = SurveyInputs(spark, sf0001)
    out = estimates.labour_market_indicators(inp).toPandas()
    whole = out[out.nomProvincia.isna() & out.etnia.isna()].set_index("anio")
    for part in (out.nomProvincia.notna() & out.etnia.isna(), out.nomProvincia.isna() & out.etnia.notna()):
        assert out[part].groupby("anio").labour_force.sum().to_dict() == pytest.approx(whole.labour_force.to_dict())
    heavier = inp.persons.withColumn("factor_expansion", F.col("factor_expansion") * 3)
    again = estimates.labour_market_indicators(SurveyInputs(spark, persons=heavier, provinces=inp.provinces)).toPandas()
    assert again.pct_unemployed.to_numpy() == pytest.approx(out.pct_unemployed.to_numpy())


def test_shorter_combinations_are_listed_too(spark, sf0001):
    rows = extended.high_earner_combinations(SurveyInputs(spark, sf0001)).collect()
    listed = {(r.etnia, *[r[t] for t in extended.TRAITS]) for r in rows}
    assert len(listed) == len(rows) > 0
    for group, *traits in listed:
        used = [i for i, t in enumerate(traits) if t is not None]
        if len(used) > 2:
            assert all((group, *[None if i == left_out else t for i, t in enumerate(traits)]) in listed for left_out in used)
