"""Command line: run one job over a folder of tables.

    python -m martlet list
    python -m martlet run push_attribution_mart --tables /data/marts_input --out /data/out/push
    python -m martlet refresh --tables /data/marts_input --root /data/marts --as-of 2024-06-16

``run`` writes the job's result as parquet to ``--out`` (or prints a sample
without it). ``refresh`` rebuilds the five marts for one as-of day.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martlet.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--as-of", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"martlet {args.command}").getOrCreate()
    if args.command == "run":
        df = JOBS[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
    else:
        from martlet.plans.refresh import daily_marts_refresh

        daily_marts_refresh(spark, args.tables, as_of=args.as_of, root=args.root).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
