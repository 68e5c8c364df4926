"""Run one job over a folder of tables from the command line.

    python -m chatlake top_posters /data/chat                # print the result
    python -m chatlake stats_report /data/chat --out /data/out/report
    python -m chatlake --list

Jobs are the ``(spark, tables_dir)`` functions of ``chatlake.plans``.
With ``--out`` the result is written as Parquet instead of printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chatlake.plans import archive, enrichment, feed, live, loads, statistics
from chatlake.session import configure

MODULES = [statistics, loads, archive, feed, enrichment, live]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m chatlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=25, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    # The master comes from spark-submit or the cluster's settings; without either, Spark runs locally.
    spark = configure(SparkSession.builder.appName("chatlake").getOrCreate())
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
