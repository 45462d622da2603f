"""The command-line runner runs an analysis and writes its result."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

ROOT = Path(__file__).resolve().parents[1]


def test_runs_and_writes_an_analysis(sf0001, tmp_path):
    out = tmp_path / "result"
    done = subprocess.run(
        [sys.executable, "-m", "surveyframe", "final.income_max", sf0001, "--out", str(out), "--master", "local[2]"],
        cwd=ROOT,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["etnia", "income_max"]
    assert table.num_rows == 4
