"""Command line: stage raw CSV deliveries, or run the batch job.

    python -m ledgerline stage --source transactions=raw/txns --dest transactions=staged/txns ...
    python -m ledgerline run --source transactions=staged/txns ... --dest classified_data=out/cd ...

Paths are anything Spark can read or write (local folders, HDFS, object
stores).  The command starts its own Spark session; pass Spark settings with
``--conf key=value``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from ledgerline.plans.job import run
from ledgerline.plans.reports import PUBLISHED_REPORTS
from ledgerline.schemas import SOURCE_TABLES
from ledgerline.sources.csv import stage_all


def _pairs(values: list[str], allowed: tuple[str, ...], what: str) -> dict[str, str]:
    out = {}
    for item in values or []:
        name, sep, path = item.partition("=")
        if not sep or name not in allowed:
            raise SystemExit(f"{what} must be NAME=PATH with NAME one of {', '.join(allowed)}: {item!r}")
        out[name] = path
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("stage", help="convert raw CSV deliveries to typed Parquet tables")
    stage.add_argument("--source", action="append", help="table=CSV folder")
    stage.add_argument("--dest", action="append", help="table=Parquet destination")
    job = sub.add_parser("run", help="build the ledger and write the six reports")
    job.add_argument("--source", action="append", help="table=staged Parquet table")
    job.add_argument("--dest", action="append", help="report=destination")
    job.add_argument("--format", default="parquet", help="table format of the reports (parquet or delta)")
    job.add_argument("--quarantine", help="destination for the transactions cleaning drops")
    job.add_argument("--partition", action="append", help="report=column[,column...] to partition a report by")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    builder = SparkSession.builder.appName(f"ledgerline-{args.command}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    try:
        if args.command == "stage":
            report = stage_all(
                spark, _pairs(args.source, SOURCE_TABLES, "--source"), _pairs(args.dest, SOURCE_TABLES, "--dest")
            )
            report.row_counts(spark).show(truncate=False)
            for name in report.skipped:
                logging.getLogger("ledgerline").warning("skipped %s: no CSV input or no destination", name)
        else:
            summary = run(
                spark,
                _pairs(args.source, SOURCE_TABLES, "--source"),
                _pairs(args.dest, PUBLISHED_REPORTS, "--dest"),
                fmt=args.format,
                quarantine=args.quarantine,
                partition_by={k: v.split(",") for k, v in _pairs(args.partition, PUBLISHED_REPORTS, "--partition").items()},
            )
            summary.show(truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
