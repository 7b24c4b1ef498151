"""The published reports, grouped as the analysis and enrichment steps deliver them.

Analysis: total_deposits_withdrawals, total_balance_by_account_type and
avg_transaction_per_customer.  Enrichment: classified_data,
weekly_aggregates and largest_transactions.  Each step returns its reports
as lazy DataFrames; ``summarise`` turns any set of them into one row per
report with a row count and an exact control total.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.errors import TableCheckError
from ledgerline.operators.aggregates import customer_averages, monthly_balances, monthly_flows, weekly_counts
from ledgerline.operators.checks import require_columns
from ledgerline.operators.cleaning import classify
from ledgerline.operators.ranking import top_per_group
from ledgerline.schemas import ANALYSIS_COLUMNS

ANALYSIS_REPORTS = ("total_deposits_withdrawals", "total_balance_by_account_type", "avg_transaction_per_customer")
ENRICHMENT_REPORTS = ("classified_data", "weekly_aggregates", "largest_transactions")
PUBLISHED_REPORTS = ENRICHMENT_REPORTS + ANALYSIS_REPORTS


def analysis_reports(ledger: DataFrame) -> dict[str, DataFrame]:
    """The three analysis reports; raises listing every ledger column they need and lack.

    An empty ledger is accepted and gives empty reports.
    """
    require_columns(ledger, ANALYSIS_COLUMNS)
    return {
        "total_deposits_withdrawals": monthly_flows(ledger, "account_id"),
        "total_balance_by_account_type": monthly_balances(ledger),
        "avg_transaction_per_customer": customer_averages(ledger),
    }


def classified_reports(classified: DataFrame) -> dict[str, DataFrame]:
    """weekly_aggregates and largest_transactions from already classified rows."""
    return {
        "weekly_aggregates": weekly_counts(classified),
        "largest_transactions": top_per_group(classified, "classification"),
    }


def enrichment_reports(ledger: DataFrame | None, *, check: bool = True) -> dict[str, DataFrame]:
    """classified_data, weekly_aggregates and largest_transactions from the ledger.

    With ``check`` a missing or empty ledger raises first.
    """
    if ledger is None:
        raise TableCheckError("ledger", "missing")
    if check and ledger.isEmpty():
        raise TableCheckError("ledger", "empty")
    classified = classify(ledger)
    return {"classified_data": classified, **classified_reports(classified)}


def control_total(report: str) -> Column:
    """The exact control total of a published report: what its rows add up to."""
    totals = {
        "total_deposits_withdrawals": F.sum("total_deposit") + F.sum("total_withdrawal"),
        "total_balance_by_account_type": F.sum("total_balance"),
        "avg_transaction_per_customer": F.sum("avg_transaction_amount"),
        "classified_data": F.sum("amount"),
        "weekly_aggregates": F.sum("transaction_count"),
        "largest_transactions": F.sum("amount"),
    }
    return totals[report]


def summarise(reports: Mapping[str, DataFrame], *, label: str = "report", scale: int = 6) -> DataFrame:
    """One row per report: ``label``, row_count and control_total as decimal(38, ``scale``)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count"), control_total(name).cast(f"decimal(38,{scale})").alias("control_total"))
        .select(F.lit(name).alias(label), "row_count", "control_total")
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
