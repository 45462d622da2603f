"""Every module imports without a running Spark session."""

from __future__ import annotations

import pkgutil
import subprocess
import sys
from pathlib import Path

import surveyframe

ROOT = Path(__file__).resolve().parents[1]


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(surveyframe.__path__, "surveyframe.") if m.name != "surveyframe.__main__"]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    done = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr
    assert len(names) > 20
