"""Run one analysis from the command line.

    python -m surveyframe ANALYSIS BASE_DIR [--out PATH] [--show N] [--master URL]

ANALYSIS is ``module.function`` under ``surveyframe.plans`` (for example
``final.income_outliers_by_province``) or a bare function name found in one
of those modules.  The result is written as Parquet to ``--out`` and/or its
first rows printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from surveyframe.session import build_session

MODULES = ["final", "reports", "middle", "early", "extended", "quality", "loading", "maintenance", "models", "notebooks", "catalogue"]


def find_analysis(name: str):
    if "." in name:
        module, function = name.rsplit(".", 1)
        return getattr(importlib.import_module(f"surveyframe.plans.{module}"), function)
    for module in MODULES:
        found = getattr(importlib.import_module(f"surveyframe.plans.{module}"), name, None)
        if callable(found):
            return found
    raise SystemExit(f"no analysis named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surveyframe", description=__doc__.split("\n\n")[0])
    parser.add_argument("analysis")
    parser.add_argument("base_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = find_analysis(args.analysis)(spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
