"""The ledger: cleaned transactions joined to their accounts and customers.

Cleaning drops every row with a null in any column, per input, before the
joins.  The joins are inner equi-joins on exact key text, so orphans
disappear and repeated keys multiply rows.

Join order: accounts are enriched with their customers first, then the
transactions are joined to the enriched accounts.  Inner joins commute, so
the rows are the same as joining transactions to accounts and then to
customers, but the largest table is shuffled once instead of twice.  Both
sides of the last join are plain shuffles, so adaptive execution can split a
clearing account that holds a large share of the transactions.  Each task
keeps its share of the accounts in a hash table and passes the transactions
by it.  Sorting them for the join instead would take memory for all of the
task's transactions, and spill them once they are many.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.operators.aggregates import monthly_flows
from ledgerline.operators.checks import require_tables
from ledgerline.operators.cleaning import complete_rows, dates_to_timestamps, with_month
from ledgerline.operators.quality import ledger_rows_per_account
from ledgerline.schemas import ACCOUNTS, CUSTOMERS, LEDGER_COLUMNS, SOURCE_TABLES, TRANSACTIONS, date_columns


def _complete_and_dated(df: DataFrame, schema) -> DataFrame:
    """Complete rows with declared dates as timestamps; a date that fails to parse drops its row too."""
    dated = dates_to_timestamps(complete_rows(df), schema)
    converted = [c for c in date_columns(schema) if c in df.columns and isinstance(df.schema[c].dataType, StringType)]
    return complete_rows(dated) if converted else dated


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Complete transaction rows with the date as a timestamp and the month key added."""
    return with_month(_complete_and_dated(transactions, TRANSACTIONS))


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Complete account rows."""
    return _complete_and_dated(accounts, ACCOUNTS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Complete customer rows with join_date as a timestamp."""
    return _complete_and_dated(customers, CUSTOMERS)


def enriched_accounts(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Complete accounts joined to complete customers on customer_id."""
    return clean_accounts(accounts).join(clean_customers(customers), "customer_id")


def join_owners(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    """Ledger rows of cleaned transactions and the accounts joined to their customers; no transaction is sorted.

    The month follows from the date, so it is added after the join and not shuffled.
    """
    return with_month(transactions.join(owners.hint("shuffle_hash"), "account_id")).select(*LEDGER_COLUMNS)


def join_ledger(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean and join the three tables, without the non-empty gate."""
    return join_owners(clean_transactions(transactions), enriched_accounts(accounts, customers))


def build_ledger(tables: Mapping[str, DataFrame | None], *, check: bool = True) -> DataFrame:
    """The denormalised ledger, one row per matching (transaction, account, customer).

    ``tables`` holds 'transactions', 'accounts' and 'customers'.  With
    ``check`` the first missing or empty input raises before anything else
    runs.
    """
    if check:
        require_tables(tables, SOURCE_TABLES)
    return join_ledger(tables["transactions"], tables["accounts"], tables["customers"])


def account_flows(tables: Mapping[str, DataFrame | None], *, normalise: bool = False) -> DataFrame:
    """``monthly_flows(build_ledger(tables), "account_id")``, summed before the join.

    Transactions are totalled per account and month first.  Those few rows
    are joined to the accounts and multiplied by the number of ledger rows
    that each transaction of the account has, so no account's transactions
    ever meet in one task.
    """
    require_tables(tables, SOURCE_TABLES)
    totals = monthly_flows(clean_transactions(tables["transactions"]), "account_id", normalise=normalise)
    times = ledger_rows_per_account(clean_accounts(tables["accounts"]), clean_customers(tables["customers"]))
    return totals.join(times.where("ledger_rows > 0"), "account_id").select(
        "account_id",
        "year_month",
        *[(F.col(c) * F.col("ledger_rows")).cast("decimal(28,2)").alias(c) for c in ("total_deposit", "total_withdrawal")],
    )
