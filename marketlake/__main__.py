"""The jobs that a scheduler starts, as commands.

``python -m marketlake copy --input FOLDER --output FOLDER`` copies a Parquet dataset; readers follow the
output's manifest. ``python -m marketlake export --input PATTERN --output FOLDER`` writes all matching files to a new folder that any
Parquet reader can open. ``python -m marketlake refresh --users PATH --listings PATH --lake FOLDER --run-ts TIME`` takes one
batch of raw extracts through the lake and prints the run report.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from marketlake.plans.pipeline import refresh
from marketlake.sources.sinks import copy_overwrite, export_files
from marketlake.sources.tables import read_merged


def _utc(text: str) -> datetime:
    """A time in ISO format; without an offset it is UTC."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketlake", description="Jobs of the marketplace's data lake.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, purpose in (("copy", "copy a Parquet dataset, replacing what the output held"),
                          ("export", "write all matching Parquet files to a new folder as one plain dataset")):
        job = jobs.add_parser(name, help=purpose)
        job.add_argument("--input", required=True, help="a path or file pattern")
        job.add_argument("--output", required=True)
    daily = jobs.add_parser("refresh", help="take one batch of raw extracts through bronze, silver and gold")
    daily.add_argument("--users", required=True, nargs="+", help="raw user extracts")
    daily.add_argument("--listings", required=True, nargs="+", help="raw listing extracts")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--run-ts", required=True, type=_utc, help="names the batch; a retry with the same time adds nothing twice")
    return parser


def main(arguments: list[str] | None = None) -> None:
    args = _arguments().parse_args(arguments)
    spark = SparkSession.builder.appName(f"marketlake-{args.job}").getOrCreate()
    if args.job == "copy":
        rows, _ = copy_overwrite(spark, args.input, args.output)
        print(f"copied {rows} rows to {args.output}")
    elif args.job == "export":
        print(f"exported {export_files(spark, args.input, args.output)} rows to {args.output}")
    else:
        refresh(spark, read_merged(spark, args.users), read_merged(spark, args.listings), args.lake, args.run_ts).show(truncate=False)


if __name__ == "__main__":
    main()
