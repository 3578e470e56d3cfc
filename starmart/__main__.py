"""Run one job from the command line: ``python -m starmart <job> <tables_dir> [--rows N] [--out PATH]``.

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("reports", "raw", "fact", "files", "loads")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"starmart.jobs.{module}")
        job = getattr(mod, name, None)
        if callable(job) and getattr(job, "__module__", "") == mod.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m starmart", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"starmart-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
