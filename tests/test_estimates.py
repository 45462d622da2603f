"""Statistical estimates against literal values, brute force and the laws they obey."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from surveyframe.operators.regression import least_squares
from surveyframe.plans import estimates
from surveyframe.plans.inputs import SurveyInputs
from surveyframe.schema import PERSON_SCHEMA

MESTIZO, WHITE, INDIGENOUS = "6 - Mestizo", "7 - Blanco", "1 - Indígena"


def persons(spark, rows, columns):
    """Made-up persons: the given columns, all others NULL."""
    types = {f.name: f.dataType.simpleString() for f in PERSON_SCHEMA}
    few = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))
    return few.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA])


def test_precision_by_hand(spark):
    # made-up: one household of two, one person alone, two rows without id; then a cell with one household
    rows = [
        (Decimal(101), 2020, MESTIZO, 100, 1.0), (Decimal(102), 2020, MESTIZO, 300, 1.0), (Decimal(201), 2020, MESTIZO, 400, 2.0),
        (None, 2020, MESTIZO, 100, 1.0), (None, 2020, MESTIZO, 200, 1.0), (Decimal(301), 2020, MESTIZO, 999999, 1.0),
        (Decimal(401), None, WHITE, 50, 3.0), (Decimal(402), None, WHITE, 70, 0.0),
    ]
    columns = ["id", "anio", "etnia", "ingreso_laboral", "factor_expansion"]
    table = persons(spark, rows, columns)
    lone, several = estimates.income_mean_precision(SurveyInputs(spark, persons=table)).collect()
    assert (lone.anio, lone.n_rows, lone.n_households, lone.mean_income, lone.std_error, lone.lower) == (None, 1, 1, 50, None, None)
    mean = 1500 / 6
    errors = np.array([100 + 300 - 2 * mean, 2 * (400 - mean), 100 - mean, 200 - mean]) / 6
    assert (several.n_rows, several.n_households, several.mean_income) == (5, 4, mean)
    assert several.std_error == pytest.approx((4 / 3 * (errors**2).sum()) ** 0.5)
    scaled = table.withColumn("factor_expansion", F.col("factor_expansion") * 7)
    again = estimates.income_mean_precision(SurveyInputs(spark, persons=scaled)).collect()[1]
    assert again.std_error == pytest.approx(several.std_error)


def test_inequality_equals_the_pairwise_formula(spark):
    # made-up incomes: a spread year, a year of equal incomes, a year of zeros
    incomes = {2019: {MESTIZO: [0, 100, 100, 900], WHITE: [70_000, 140_000]}, 2020: {MESTIZO: [5, 5], WHITE: [5]}, 2021: {WHITE: [0, 0]}}
    rows = [(year, group, x) for year, groups in incomes.items() for group, xs in groups.items() for x in xs]
    table = persons(spark, rows + [(2019, WHITE, 999999), (2019, WHITE, -3)], ["anio", "etnia", "ingreso_laboral"])
    found = {(r.anio, r.etnia): r for r in estimates.income_inequality_by_year(SurveyInputs(spark, persons=table)).collect()}

    def theil(xs):
        shares = np.array([x / xs.mean() for x in xs if x > 0])
        return (shares * np.log(shares)).sum() / len(xs)

    assert len(found) == 8
    for year, groups in incomes.items():
        for group, xs in [*groups.items(), (None, sum(groups.values(), []))]:
            xs, row = np.array(xs, dtype=float), found[year, group]
            if xs.sum() == 0:
                assert (row.n, row.mean_income, row.gini, row.theil, row.between_share) == (len(xs), 0, None, None, None)
                continue
            assert row.gini == pytest.approx(np.abs(xs[:, None] - xs).sum() / (2 * len(xs) ** 2 * xs.mean()))
            assert row.theil == pytest.approx(theil(xs))
    everyone = np.array(sum(incomes[2019].values(), []), dtype=float)
    within = sum(sum(xs) / everyone.sum() * theil(np.array(xs, dtype=float)) for xs in incomes[2019].values())
    assert found[2019, None].between_share == pytest.approx(1 - within / theil(everyone))
    assert found[2020, None].between_share is None and found[2020, None].theil == 0


def test_least_squares_tells_what_the_data_determine():
    rng = np.random.default_rng(4)
    a = rng.integers(0, 3, (40, 4))
    x = np.column_stack([np.ones(40, int), a[:, 0], a[:, 1], a[:, 0] + a[:, 1], a[:, 2], a[:, 3], a[:, 3]])
    y = rng.integers(0, 1000, 40)
    products = [[int(v) for v in row] for row in np.column_stack([x, y]).T @ np.column_stack([x, y])]
    free, *twins = least_squares(products, 3, 40)
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ beta
    variance = residual @ residual / (40 - rank) * np.linalg.pinv(x.T @ x)[4, 4]
    assert rank == 5 and free.estimate == pytest.approx(beta[4]) and free.std_error == pytest.approx(variance**0.5)
    assert twins == [(None, None)] * 2


def test_adjusted_gap_equals_a_fit_on_all_rows(spark, sf0001):
    inp = SurveyInputs(spark, sf0001)
    columns = [*estimates.CONTROLS, "etnia"]
    rows = inp.geo4.select(*columns, "edad", "ingreso_laboral").toPandas().dropna()
    rows = rows[rows.ingreso_laboral != 999999]
    age, y = rows.edad.astype(float), rows.ingreso_laboral.astype(float)
    for baseline in (0, -1):  # whichever value of a control is the baseline
        dummies = []
        for c in columns:
            d = pd.get_dummies(rows[c]).astype(float)
            dummies.append(d.drop(columns=MESTIZO if c == "etnia" else d.columns[baseline]))
        x = pd.concat([pd.Series(1.0, rows.index), age / 100, (age / 100) ** 2, *dummies], axis=1)
        beta, _, rank, _ = np.linalg.lstsq(x.values, y.values, rcond=None)
        residual = y.values - x.values @ beta
        variance = residual @ residual / (len(rows) - rank) * np.linalg.pinv(x.values.T @ x.values)
        names = [*x.columns]
        for r in estimates.adjusted_income_gap(inp).collect():
            at = names.index(r.etnia)
            assert r.n_rows == (rows.etnia == r.etnia).sum()
            assert r.raw_gap == pytest.approx(y[rows.etnia == r.etnia].mean() - y[rows.etnia == MESTIZO].mean())
            assert r.adjusted_gap == pytest.approx(beta[at], rel=1e-6)
            assert r.std_error == pytest.approx(variance[at, at] ** 0.5, rel=1e-6)


def test_adjusted_gap_of_a_group_in_a_province_of_its_own(spark):
    lookups = {
        "provinces": spark.createDataFrame([(1, "A", "r"), (2, "B", "r")], "provincia int, nomProvincia string, region string"),
        "cantons": spark.createDataFrame([(101, "c", 1)], "codigoCanton int, nomCanton string, provincia int"),
    }
    columns = ["anio", "provincia", "canton", "area", "genero", "edad", "nivel_de_instruccion", "etnia", "ingreso_laboral", "sectorizacion", "grupo_ocupacion"]

    def row(province, age, group, income):  # made-up persons, alike but for these
        return (2020, province, 101, "u", "m", age, "e", group, income, "s", "o")

    rows = [row(1, 20, MESTIZO, 100), row(1, 30, MESTIZO, 200), row(1, 41, MESTIZO, 250), row(1, 50, WHITE, 400), row(2, 30, INDIGENOUS, 90)]
    rows.append(row(1, None, WHITE, 1))
    table = persons(spark, rows, columns)
    indigenous, white = estimates.adjusted_income_gap(SurveyInputs(spark, persons=table, **lookups)).collect()
    assert (indigenous.n_rows, indigenous.adjusted_gap, indigenous.std_error) == (1, None, None)
    assert indigenous.raw_gap == pytest.approx(90 - 550 / 3)
    assert white.adjusted_gap is not None and white.std_error is None  # as many terms as rows
    assert estimates.adjusted_income_gap(SurveyInputs(spark, persons=table.limit(0), **lookups)).collect() == []


def surveyed(spark, cells):
    """Made-up persons from (group, gender, weight, income) with all other margins alike."""
    rows = [(2020, 1, "u", g, "04 - x", e, w, y) for e, g, w, y in cells]
    return persons(spark, rows, ["anio", "provincia", "area", "genero", "nivel_de_instruccion", "etnia", "factor_expansion", "ingreso_laboral"])


def test_nonresponse_weights_meet_all_margins(spark):
    cells = [(MESTIZO, "m", 2.0, 100), (MESTIZO, "m", 1.0, None), (MESTIZO, "f", 1.0, 300), (MESTIZO, "f", 3.0, 999999)]
    cells += [(WHITE, "m", 1.0, 500), (WHITE, "f", 2.0, 900), (WHITE, "f", 2.0, None), (INDIGENOUS, "f", 5.0, None), (WHITE, None, 9.0, 9)]
    mestizo, white = estimates.income_nonresponse_adjustment(SurveyInputs(spark, persons=surveyed(spark, cells))).collect()
    # by hand, fitting the two margins in turn until nothing changes
    w, groups, genders = np.array([[2.0, 1.0], [1.0, 2.0]]), np.array([7.0, 5.0]), np.array([4.0, 8.0])
    for _ in range(500):
        w *= (groups / w.sum(1))[:, None]
        w *= genders / w.sum(0)
    assert (mestizo.n_rows, mestizo.n_respondents, white.n_rows, white.n_respondents) == (4, 2, 3, 2)
    assert mestizo.mean_before == pytest.approx(500 / 3) and mestizo.mean_after == pytest.approx((w[0] @ [100, 300]) / 7)
    assert white.mean_after == pytest.approx((w[1] @ [500, 900]) / 5)


def test_nonresponse_without_a_solution_fails(spark):
    # only men of one group and women of the other report: their totals cannot be met together
    cells = [(MESTIZO, "m", 1.0, 1), (WHITE, "f", 1.0, 1), (MESTIZO, "f", 3.0, None)]
    with pytest.raises(ValueError, match="no positive weights"):
        estimates.income_nonresponse_adjustment(SurveyInputs(spark, persons=surveyed(spark, cells)))
