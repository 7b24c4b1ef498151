"""Sources and sinks: typed Parquet and CSV scans, staging, and table writes."""

from ledgerline.sources.csv import (
    CSV_OPTIONS,
    StageReport,
    quarantine_rejected_lines,
    read_csv,
    rejected_lines,
    stage_all,
    stage_csv,
)
from ledgerline.sources.parquet import read_table, read_tables, stored_schema_problems
from ledgerline.sources.sinks import (
    WriteOutcome,
    check_destinations,
    ensure_format,
    outcome_report,
    read_written,
    write_table,
    write_tables,
)

__all__ = [
    "CSV_OPTIONS",
    "StageReport",
    "WriteOutcome",
    "check_destinations",
    "ensure_format",
    "outcome_report",
    "quarantine_rejected_lines",
    "read_csv",
    "read_table",
    "read_tables",
    "read_written",
    "rejected_lines",
    "stage_all",
    "stage_csv",
    "stored_schema_problems",
    "write_table",
    "write_tables",
]
