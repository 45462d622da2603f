"""Each study run writes the results that its single analyses give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyframe.plans import notebooks
from surveyframe.plans.inputs import SurveyInputs
from surveyframe.plans.loading import canton_file_load, province_file_load

STUDIES = [
    (notebooks.eda_early_notebook, notebooks.EARLY_RESULTS),
    (notebooks.eda_middle_notebook, notebooks.MIDDLE_RESULTS),
    (notebooks.eda_final_notebook, notebooks.FINAL_RESULTS),
]


def rounded(df):
    """Rows with doubles cut to nine digits, as sums depend on the order of rows."""
    columns = [F.format_string("%.9g", c).alias(c) if t == "double" else F.col(f"`{c}`") for c, t in df.dtypes]
    return sorted(map(repr, df.select(*columns).collect()))


@pytest.mark.parametrize("study,results", STUDIES, ids=["early", "middle", "final"])
def test_study_results_equal_single_analyses(spark, sf0001, study, results):
    inputs = SurveyInputs(spark, sf0001)
    if study is notebooks.eda_final_notebook:  # it loads the code lists from their delivered files
        lists = {"provinces": province_file_load(spark, sf0001), "cantons": canton_file_load(spark, sf0001)}
        inputs = SurveyInputs(spark, sf0001, **lists)
    written = {r.result: r for r in study(spark, sf0001).collect()}
    assert written.keys() == results.keys()
    for name, analysis in results.items():
        found = rounded(spark.read.parquet(written[name].path))
        assert len(found) == written[name].n_rows
        assert found == rounded(analysis(inputs)), name
