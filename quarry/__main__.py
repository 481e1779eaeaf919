"""Run one named job over a folder of raw tables and write its result.

    python -m quarry JOB DATA_FOLDER OUTPUT_FOLDER [--format parquet|csv|json]
    python -m quarry JOB DATA_FOLDER --explain
    python -m quarry --check-schemas DATA_FOLDER
    python -m quarry --list

The session comes from ``spark-submit`` or the local defaults.  The output
folder must not exist yet: the runner never replaces existing data.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from quarry.jobs import all_jobs
from quarry.sources.tables import schema_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run a quarry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data", nargs="?", help="folder holding one Parquet file or folder per raw table")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the job's formatted plan instead of running it")
    parser.add_argument("--check-schemas", metavar="DATA_FOLDER",
                        help="compare the stored raw tables with their declared schemas and exit")
    args = parser.parse_args(argv)
    jobs = all_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.check_schemas:
        spark = SparkSession.builder.appName("quarry-schemas").getOrCreate()
        report = schema_report(spark, args.check_schemas)
        differences = report.where("status <> 'ok'")
        differences.show(truncate=False)
        return 1 if differences.count() else 0
    if not (args.job and args.data and (args.output or args.explain)):
        parser.error("JOB, DATA_FOLDER and OUTPUT_FOLDER (or --explain) are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    if args.explain:
        jobs[args.job](spark, args.data).explain("formatted")
        return 0
    writer = jobs[args.job](spark, args.data).write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
