"""Command line: run one job over a folder of tables.

    python -m biblioflow <job> <data_dir> [--output PATH] [--format parquet] [--show N]

Without ``--output`` the first rows are printed.  ``python -m biblioflow --list``
names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from biblioflow import jobs


def available_jobs() -> dict:
    """Public functions of :mod:`biblioflow.jobs` taking ``(spark, data_dir)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="biblioflow", description="Run a bibliography job on Spark.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as a table here")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    from pyspark.sql import SparkSession

    from biblioflow.sources.sinks import write_table

    spark = SparkSession.builder.appName(f"biblioflow-{args.job}").getOrCreate()
    result = found[args.job](spark, args.data_dir)
    if args.output:
        write_table(result, args.output, fmt=args.format)
        print(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
