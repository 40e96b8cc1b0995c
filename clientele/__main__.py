"""Command line: run the daily build or one job.

    python -m clientele build --raw /data/raw --out /data/marts [--as-of 2026-01-02T06:00:00]
    python -m clientele job customer_profile --raw /data/raw --out /data/exports/profile
    python -m clientele list

Run it with ``spark-submit`` on a cluster (the session comes from the
platform, and ``spark.checkpoint.dir`` must name a shared folder) or with plain
``python`` for a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from clientele.config import AS_OF_CONF
from clientele.session import configure


def _jobs() -> dict:
    from clientele.plans import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clientele", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="full daily build into an output folder")
    build.add_argument("--raw", required=True, help="folder holding <table>.parquet per raw feed")
    build.add_argument("--out", required=True, help="output folder for marts, features, history and checks")
    build.add_argument("--as-of", help="reporting clock, ISO format (default 2026-01-01T06:00:00)")
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--raw", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--as-of")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0

    spark = configure(SparkSession.builder.appName(f"clientele-{args.command}").getOrCreate())
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    if args.command == "build":
        from clientele.plans.build import daily_build

        report = daily_build(spark, args.raw, args.out, datetime.fromisoformat(args.as_of) if args.as_of else None)
        blocking = report.where("blocks_publication").count()
        print(f"build written to {args.out}; blocking quality failures: {blocking}")
        return 1 if blocking else 0
    jobs = _jobs()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name}; see 'python -m clientele list'")
    jobs[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
    print(f"{args.name} written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
