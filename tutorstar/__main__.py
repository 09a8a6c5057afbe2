"""Command line: run the daily loads, refresh the reports, or write any job's result.

  python -m tutorstar load --raw <landed drops> --silver <store>      load every pending drop,
                                                                       then rebuild the reports
  python -m tutorstar run <job> --tables <folder> --out <folder>      write one job's result as Parquet
  python -m tutorstar list                                            list the jobs

The session comes from `SparkSession.builder.getOrCreate()`, so spark-submit settings apply;
`spark.checkpoint.dir` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tutorstar import runs
from tutorstar.plans import jobs


def _jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tutorstar")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load pending drops and refresh the reports")
    load.add_argument("--raw", required=True)
    load.add_argument("--silver", required=True)
    load.add_argument("--layout", choices=("landed", "text"), default="landed", help="Parquet or text drops")
    run = sub.add_parser("run", help="write one job's result")
    run.add_argument("job", choices=sorted(_jobs()))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = SparkSession.builder.appName(f"tutorstar-{args.command}").getOrCreate()
    if args.command == "load":
        raw, store = jobs.RawDrops(spark, args.raw, args.layout), jobs.SilverStore(spark, args.silver)
        loaded = jobs.resume_daily_loads(raw, store)
        counts = jobs.refresh_reports(store)
        print(json.dumps({"loaded": [str(d) for d in loaded], "reports": counts}))
    else:
        _jobs()[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
