"""Composite plans: the ledger, report groups, incremental upkeep and the batch job."""

from ledgerline.plans.job import ledger_is_empty, run, run_from_csv, run_tables
from ledgerline.plans.ledger import build_ledger, clean_transactions, enriched_accounts, join_ledger
from ledgerline.plans.reports import (
    ANALYSIS_REPORTS,
    ENRICHMENT_REPORTS,
    PUBLISHED_REPORTS,
    analysis_reports,
    classified_reports,
    enrichment_reports,
    summarise,
)

__all__ = [
    "ANALYSIS_REPORTS",
    "ENRICHMENT_REPORTS",
    "PUBLISHED_REPORTS",
    "analysis_reports",
    "build_ledger",
    "classified_reports",
    "clean_transactions",
    "enriched_accounts",
    "enrichment_reports",
    "join_ledger",
    "ledger_is_empty",
    "run",
    "run_from_csv",
    "run_tables",
    "summarise",
]
