"""The six published reports, each written as a table of its own and read back.

``ledgerline.plans.job`` writes all six in one run.  These functions publish a
single report, for a rerun or for a reader who needs no other.  Each takes a
fresh folder below the session's shared one, so earlier tables stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import queries
from ledgerline.plans.workspace import run_folder
from ledgerline.sources.sinks import ensure_format, read_written, write_table


def publish(spark: SparkSession, name: str, rows: DataFrame, *, fmt: str = "parquet") -> DataFrame:
    """Write a report to a fresh folder and return the written table."""
    ensure_format(spark, fmt)
    path = f"{run_folder(spark)}/reports/{name}"
    write_table(rows, path, fmt=fmt)
    return read_written(spark, path, fmt).select(*rows.columns)


def classified_data(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with amount classes."""
    return publish(spark, "classified_data", queries.classified_data(spark, folder))


def total_deposits_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per account per month."""
    return publish(spark, "total_deposits_withdrawals", queries.total_deposits_withdrawals(spark, folder))


def total_balance_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per account type per month, once per ledger row."""
    return publish(spark, "total_balance_by_account_type", queries.total_balance_by_account_type(spark, folder))


def avg_transaction_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Mean transaction amount per customer."""
    return publish(spark, "avg_transaction_per_customer", queries.avg_transaction_per_customer(spark, folder))


def weekly_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Classified rows per class per ISO week number."""
    return publish(spark, "weekly_aggregates", queries.weekly_aggregates(spark, folder))


def largest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The largest classified row of each class."""
    return publish(spark, "largest_transactions", queries.largest_transactions(spark, folder))
