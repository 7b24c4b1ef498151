"""Row-by-row comparison of the reports of two runs of the batch job.

Before a change of the job goes live, its reports are set beside those of the
job as it is.  Rows are compared whole and counted, so repeated rows and their
order need no key.  Only the rows that differ are written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.concurrency import run_concurrently
from ledgerline.plans.deliveries import LINE_TABLES, run_latest
from ledgerline.plans.job import run
from ledgerline.plans.queries import report_destinations
from ledgerline.plans.tables import load_lines
from ledgerline.plans.workspace import run_folder
from ledgerline.schemas import SCHEMAS
from ledgerline.sources.csv import parse_lines
from ledgerline.sources.sinks import write_table


def left_over_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows that one table has more often than the other.

    Adds ``run`` ('first' or 'second') and ``times``, how many more there are.
    Nulls equal each other; both tables have the same columns.
    """
    both = first.withColumn("more", F.lit(1)).unionByName(second.withColumn("more", F.lit(-1)))
    counted = both.groupBy(*first.columns).agg(F.sum("more").alias("more")).where("more <> 0")
    run_name = F.when(F.col("more") > 0, "first").otherwise("second")
    return counted.select(*first.columns, run_name.alias("run"), F.abs("more").alias("times"))


def compare_reports(first: Mapping[str, DataFrame], second: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """One row per report: ``common_rows``, ``only_first`` and ``only_second``.

    The rows left over of each report are written to its own table below
    ``folder``.
    """
    run_concurrently([lambda n=name: write_table(left_over_rows(first[n], second[n]), f"{folder}/{n}") for name in first])
    found = None
    for name, rows in first.items():
        sums = [
            F.coalesce(F.sum(F.when(F.col("run") == side, F.col("times"))), F.lit(0)).alias(f"only_{side}") for side in ("first", "second")
        ]
        left = rows.sparkSession.read.parquet(f"{folder}/{name}").agg(*sums)
        total = rows.agg(F.count(F.lit(1))).scalar()
        row = left.select(F.lit(name).alias("report"), (total - F.col("only_first")).alias("common_rows"), "only_first", "only_second")
        found = row if found is None else found.unionByName(row)
    return found


def latest_version_differences(spark: SparkSession, folder: str) -> DataFrame:
    """What staging only the latest version of each record changes in the reports on the folder's raw files."""
    root = run_folder(spark, "differences")
    lines = {name: load_lines(spark, folder, table) for name, table in LINE_TABLES.items()}
    staged = {run_name: {name: f"{root}/{run_name}/staged/{name}" for name in lines} for run_name in ("every", "latest")}
    reports = {run_name: report_destinations(f"{root}/{run_name}") for run_name in staged}
    rows = {name: parse_lines(lines[name], SCHEMAS[name]).select(*SCHEMAS[name].names) for name in lines}
    run_concurrently([lambda n=name: write_table(rows[n], staged["every"][n]) for name in rows])
    run(spark, staged["every"], reports["every"])
    run_latest(spark, lines, staged["latest"], reports["latest"])
    first, second = ({name: spark.read.parquet(path) for name, path in reports[run_name].items()} for run_name in staged)
    return compare_reports(first, second, f"{root}/left-over")
