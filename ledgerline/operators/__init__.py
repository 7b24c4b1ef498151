"""Composable ``DataFrame -> DataFrame`` operators."""

from ledgerline.operators.aggregates import (
    approx_amount_quantiles,
    approx_distinct_accounts,
    class_counts_per_month,
    customer_activity,
    customer_averages,
    monthly_balances,
    monthly_flows,
    weekly_counts,
)
from ledgerline.operators.checks import (
    column_presence,
    missing_columns,
    require_columns,
    require_tables,
    table_status,
    table_statuses,
)
from ledgerline.operators.cleaning import (
    classify,
    complete_rows,
    dates_to_timestamps,
    incomplete_rows,
    with_iso_year,
    with_month,
    with_week,
)
from ledgerline.operators.quality import (
    accounts_without_customer,
    before_join_date,
    conflicting_versions,
    dormant_accounts,
    duplicate_account_keys,
    duplicate_transactions,
    joined_row_counts,
    ledger_rows_per_account,
    orphan_transactions,
    repeated_keys,
    row_loss_by_stage,
    type_mapping,
    unrecognised_types,
)
from ledgerline.operators.ranking import top_k_per_group, top_per_group

__all__ = [
    "accounts_without_customer",
    "approx_amount_quantiles",
    "approx_distinct_accounts",
    "before_join_date",
    "class_counts_per_month",
    "classify",
    "column_presence",
    "conflicting_versions",
    "customer_activity",
    "complete_rows",
    "customer_averages",
    "dates_to_timestamps",
    "dormant_accounts",
    "duplicate_account_keys",
    "duplicate_transactions",
    "incomplete_rows",
    "joined_row_counts",
    "ledger_rows_per_account",
    "missing_columns",
    "monthly_balances",
    "monthly_flows",
    "orphan_transactions",
    "repeated_keys",
    "require_columns",
    "require_tables",
    "row_loss_by_stage",
    "table_status",
    "table_statuses",
    "top_k_per_group",
    "top_per_group",
    "type_mapping",
    "unrecognised_types",
    "weekly_counts",
    "with_iso_year",
    "with_month",
    "with_week",
]
