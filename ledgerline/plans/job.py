"""The whole batch job: load, build the ledger, derive and write the six reports.

Order of work, chosen so that nothing is written unless everything can be:

1. every destination and the table format are checked;
2. the three tables are read with their declared schemas and must have rows;
3. the ledger's row count is computed from per-key counts (no join runs)
   and must be positive;
4. classified_data, the ledger plus its amount class, is written - the only
   step that runs the joins;
5. the other five reports are derived from that written table, so the joins
   are never evaluated twice and a lost executor re-reads files instead of
   recomputing joins; their five writes run as concurrent jobs;
6. every written table is read back for its row count and control total.

Every write replaces its destination, so rerunning after a failure leaves
exactly what one uninterrupted run leaves.  The ledger itself is not
exported.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerline.concurrency import run_concurrently
from ledgerline.errors import TableCheckError
from ledgerline.operators.checks import require_tables
from ledgerline.operators.cleaning import classify, incomplete_rows
from ledgerline.operators.quality import joined_row_counts
from ledgerline.plans.ledger import build_ledger
from ledgerline.plans.reports import PUBLISHED_REPORTS, analysis_reports, classified_reports, summarise
from ledgerline.schemas import SOURCE_TABLES
from ledgerline.sources.csv import stage_all
from ledgerline.sources.parquet import read_tables
from ledgerline.sources.sinks import WriteOutcome, check_destinations, ensure_format, read_written, write_table

log = logging.getLogger(__name__)


def ledger_is_empty(tables: Mapping[str, DataFrame]) -> bool:
    """Whether the ledger would have no rows, decided from per-key counts."""
    counts = joined_row_counts(tables["transactions"], tables["accounts"], tables["customers"]).first()
    return counts is None or counts["ledger"] == 0


def write_reports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    destinations: Mapping[str, str | None],
    *,
    fmt: str = "parquet",
    partition_by: Mapping[str, list[str]] | None = None,
) -> None:
    """Write the six reports: classified_data first, the others from what was written."""
    parts = partition_by or {}
    classified = classify(build_ledger(tables, check=False))
    write_table(classified, str(destinations["classified_data"]), fmt=fmt, partition_by=parts.get("classified_data", ()))
    log.info("wrote classified_data to %s", destinations["classified_data"])
    written = read_written(spark, str(destinations["classified_data"]), fmt).select(*classified.columns)

    derived = {**classified_reports(written), **analysis_reports(written)}
    run_concurrently(
        [
            lambda name=name: write_table(derived[name], str(destinations[name]), fmt=fmt, partition_by=parts.get(name, ()))
            for name in PUBLISHED_REPORTS[1:]
        ]
    )
    log.info("wrote %s", ", ".join(PUBLISHED_REPORTS[1:]))


def export(
    spark: SparkSession, tables: Mapping[str, DataFrame], destinations: Mapping[str, str | None], *, fmt: str = "parquet"
) -> list[WriteOutcome]:
    """Write the six reports, or none if the ledger has no rows: then every destination stays as it was."""
    check_destinations(PUBLISHED_REPORTS, destinations)
    ensure_format(spark, fmt)
    status = "skipped" if ledger_is_empty(tables) else "written"
    if status == "written":
        write_reports(spark, tables, destinations, fmt=fmt)
    return [WriteOutcome(name, str(destinations[name]), status) for name in PUBLISHED_REPORTS]


def run_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    destinations: Mapping[str, str | None],
    *,
    fmt: str = "parquet",
    quarantine: str | None = None,
    partition_by: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Run the job on already loaded tables; returns table_name, row_count, control_total per report.

    With ``quarantine`` the transactions that cleaning drops are written
    there too, each with the names of its null columns.  ``partition_by``
    names partition columns per report (for example classified_data by
    year_month, so monthly readers prune files); reports are unpartitioned
    by default.
    """
    check_destinations(PUBLISHED_REPORTS, destinations)
    ensure_format(spark, fmt)
    require_tables(tables, SOURCE_TABLES)
    if ledger_is_empty(tables):
        raise TableCheckError("ledger", "empty")
    log.info("inputs checked; ledger has rows")
    if quarantine:
        write_table(incomplete_rows(tables["transactions"]), quarantine, fmt=fmt)
    write_reports(spark, tables, destinations, fmt=fmt, partition_by=partition_by)
    back = {name: read_written(spark, str(destinations[name]), fmt) for name in PUBLISHED_REPORTS}
    return summarise(back, label="table_name", scale=6)


def run(
    spark: SparkSession,
    sources: Mapping[str, str | None],
    destinations: Mapping[str, str | None],
    *,
    fmt: str = "parquet",
    quarantine: str | None = None,
    partition_by: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    """Load the staged tables at ``sources`` and run the whole job (see the module docstring)."""
    check_destinations(PUBLISHED_REPORTS, destinations)
    ensure_format(spark, fmt)
    tables = read_tables(spark, sources)
    return run_tables(spark, tables, destinations, fmt=fmt, quarantine=quarantine, partition_by=partition_by)


def run_from_csv(
    spark: SparkSession,
    csv_paths: Mapping[str, str | None],
    staged: Mapping[str, str | None],
    destinations: Mapping[str, str | None],
    *,
    fmt: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Stage the raw CSV deliveries as Parquet, then run the job on the staged tables only."""
    check_destinations(PUBLISHED_REPORTS, destinations)
    ensure_format(spark, fmt)
    report = stage_all(spark, csv_paths, staged)
    if report.skipped:
        raise TableCheckError(report.skipped[0], "missing")
    return run(spark, staged, destinations, fmt=fmt, quarantine=quarantine)
