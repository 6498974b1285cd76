"""Command line: run one job, or the publish job on a landing folder.

    python -m rostersnap jobs
    python -m rostersnap run <job> <tables_dir> [--out <folder>] [--show N]
    python -m rostersnap publish <landing_root> <prefix> <authority_lines.parquet> <table> [--parity]

``run`` writes the job's result as Parquet to ``--out`` (or prints its first
rows); ``publish`` lands nothing itself, it publishes the newest snapshot
already landed under ``landing_root``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rostersnap.operators.dates import DEFAULT_DATE_COLUMNS, PARITY_DATE_COLUMNS
from rostersnap.plans import catalog, history, ingest, publish, records, reports, roster, screening, steps, trends
from rostersnap.sources.dimension import authority_dimension


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes ``(spark, tables_dir)``, by name."""
    found = {}
    for module in (catalog, steps, publish, reports, history, records, roster, screening, trends):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rostersnap")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    pub = sub.add_parser("publish", help="publish the newest landed snapshot")
    pub.add_argument("landing_root")
    pub.add_argument("prefix")
    pub.add_argument("authority_lines")
    pub.add_argument("table")
    pub.add_argument("--parity", action="store_true", help="also parse the waiver state as a date")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName("rostersnap").getOrCreate()
    if args.command == "run":
        df = jobs()[args.job](spark, args.tables_dir)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    dim = authority_dimension(spark.read.parquet(args.authority_lines))
    columns = PARITY_DATE_COLUMNS if args.parity else DEFAULT_DATE_COLUMNS
    table = ingest.ingest_latest(spark, args.landing_root, args.prefix, dim, columns, table=args.table)
    print(f"published {table.count()} rows to {args.table}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
