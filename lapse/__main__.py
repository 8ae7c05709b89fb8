"""Run one job from the command line.

    python -m lapse JOB FOLDER [--out PATH] [--rows N] [--master URL]

JOB is any job in ``lapse.jobs`` (e.g. ``churn_by_state``), FOLDER holds the nine
tables as ``<table>.parquet``. With ``--out`` the result is written there as Parquet
(overwrite); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lapse import jobs
from lapse.session import build_session


def available() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lapse", description=__doc__.split("\n")[1])
    parser.add_argument("job", choices=available())
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
