"""Every analysis with a DuckDB statement must agree with it.

Runs at sf0.01 and on the small "odd" copy of the tables (NULLs, repeated
rows and repeated keys).  A result must not be empty at sf0.01.
"""

from __future__ import annotations

import importlib

import pytest
from compare import assert_same, duck_connection

MODULES = ["final", "reports", "middle", "early", "extended", "quality", "loading", "maintenance", "catalogue", "cleaning", "revisions", "estimates", "release"]


def _checked_analyses():
    out = []
    for name in MODULES:
        module = importlib.import_module(f"surveyframe.plans.{name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and hasattr(module, attr[:-4].lower()):
                out.append(pytest.param(module, attr[:-4].lower(), id=attr[:-4].lower()))
    return out


CHECKED = _checked_analyses()


def test_every_module_has_checks():
    assert len(CHECKED) >= 75


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("module,name", CHECKED)
def test_matches_duckdb_sf001(spark, sf001, duck_sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    rows = assert_same(df, duck_sf001, getattr(module, name.upper() + "_SQL"))
    assert rows > 0


@pytest.mark.parametrize("module,name", CHECKED)
def test_matches_duckdb_odd(spark, odd_dir, duck_odd, module, name):
    df = getattr(module, name)(spark, odd_dir)
    assert_same(df, duck_odd, getattr(module, name.upper() + "_SQL"))
