"""Run one batch job over a folder of input tables and write its result.

    spark-submit ledgerframe/cli.py trailing_stats_job --data /data/bank --out /data/out/stats
    python -m ledgerframe.cli --list

Each job is a function of (spark, data_dir) from ``ledgerframe.plans``; the
result is written as Parquet at ``--out`` (or counted when ``--out`` is
omitted). Streaming jobs need a stream source and are started from
``ledgerframe.streaming`` instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerframe.plans import audits, customers, feeds, occupancy, transactions

MODULES = (transactions, customers, occupancy, feeds, audits)


def jobs() -> dict:
    """Every public (spark, data_dir) function of the plan modules, by name without a ``_query`` suffix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name.removesuffix("_query")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data:
        parser.error("name a listed job and --data")
    spark = SparkSession.builder.appName(f"ledgerframe {args.job}").getOrCreate()
    result = available[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
