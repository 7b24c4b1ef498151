"""Data-quality reports: rows the ledger loses, multiplies or keeps silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import all_present, normalised_type
from ledgerline.operators.cleaning import complete_rows


def orphan_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complete transactions whose account_id matches no complete account (exact match)."""
    keys = complete_rows(accounts).select("account_id").distinct()
    return complete_rows(transactions).join(keys, "account_id", "left_anti").select(*transactions.columns)


def accounts_without_customer(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Complete accounts whose customer_id matches no complete customer."""
    keys = complete_rows(customers).select("customer_id").distinct()
    return complete_rows(accounts).join(keys, "customer_id", "left_anti").select(*accounts.columns)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows: row_count and the number of distinct rows among them.

    Nulls in the same column count as equal when rows are compared.  The
    rows are first collapsed to distinct rows with counts (a partial
    aggregation), so copies of one row never pile up in one task.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def dormant_accounts(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Complete accounts that no complete transaction refers to (exact account_id match).

    Their balances never reach the monthly balance report, which only sums
    accounts with transactions.  The transaction side is reduced to its
    distinct account ids (partial aggregation) before the anti-join.
    """
    active = complete_rows(transactions).select("account_id").distinct()
    return complete_rows(accounts).join(active, "account_id", "left_anti").select(*accounts.columns)


def conflicting_versions(transactions: DataFrame) -> DataFrame:
    """Every row of a transaction_id delivered with different contents, with its number of versions.

    Exact re-deliveries alone are not conflicts.  The conflicting ids are
    found from per-row counts first, so only their rows are joined back.
    """
    keyed = transactions.where(F.col("transaction_id").isNotNull())
    conflicts = repeated_keys(keyed, "transaction_id").where(F.col("distinct_rows") > 1)
    return keyed.join(conflicts.select("transaction_id", F.col("distinct_rows").alias("versions")), "transaction_id").select(
        *transactions.columns, "versions"
    )


def duplicate_account_keys(accounts: DataFrame) -> DataFrame:
    """Account ids on more than one complete account row; each multiplies its transactions."""
    return repeated_keys(complete_rows(accounts), "account_id")


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once; distinct_rows > 1 marks conflicting versions."""
    return repeated_keys(transactions.where(F.col("transaction_id").isNotNull()), "transaction_id")


def unrecognised_types(ledger: DataFrame) -> DataFrame:
    """Exact transaction types that lower-case to neither 'deposit' nor 'withdrawal', with row counts."""
    lowered = F.lower(F.col("transaction_type"))
    return (
        ledger.where(~lowered.isin("deposit", "withdrawal"))
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def type_mapping(ledger: DataFrame) -> DataFrame:
    """Each exact transaction type with its rows, summed amount and the kind it counts as.

    matched_as is what the published reports make of it (lower-casing
    only): 'deposit', 'withdrawal' or 'other'.  normalised_as is the kind
    after also trimming and folding full-width letters.  Rows where the two
    differ are money the published monthly totals leave out.
    """

    def kind(c):
        return F.when(c == "deposit", "deposit").when(c == "withdrawal", "withdrawal").otherwise("other")

    per_type = ledger.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("amount").alias("total_amount"),
    )
    return per_type.withColumns(
        {
            "matched_as": kind(F.lower(F.col("transaction_type"))),
            "normalised_as": kind(normalised_type("transaction_type")),
        }
    )


def before_join_date(ledger: DataFrame) -> DataFrame:
    """Ledger rows dated strictly before their customer's join date."""
    return ledger.where(F.col("transaction_date") < F.col("join_date"))


def ledger_rows_per_account(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per account_id: ``account_rows``, and ``ledger_rows`` that each of its transactions has in the ledger.

    An account row counts once for every complete customer row of its owner.
    """
    per_customer = complete_rows(customers).groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    return (
        complete_rows(accounts)
        .select("account_id", "customer_id")
        .join(per_customer, "customer_id", "left")
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("account_rows"), F.sum(F.coalesce(F.col("c"), F.lit(0))).alias("ledger_rows"))
    )


def joined_row_counts(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: with_account and ledger, the row counts of the two joins, without running them.

    Complete transactions are counted per account_id, and the counts are
    multiplied by the account's rows and summed.  Every join here is between
    per-key counts, so no hot key or repeated row reaches a task in bulk.
    """
    per_account = complete_rows(transactions).groupBy("account_id").agg(F.count(F.lit(1)).alias("t"))
    return per_account.join(ledger_rows_per_account(accounts, customers), "account_id").agg(
        F.coalesce(F.sum(F.col("t") * F.col("account_rows")), F.lit(0)).cast("bigint").alias("with_account"),
        F.coalesce(F.sum(F.col("t") * F.col("ledger_rows")), F.lit(0)).cast("bigint").alias("ledger"),
    )


def row_loss_by_stage(transactions: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Transaction rows at each ledger stage: raw, complete, with_account, ledger.

    Repeated rows count each time.  The join stages come from
    ``joined_row_counts``, so nothing is joined row by row.
    """
    counted = transactions.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(all_present(transactions.columns)).alias("complete"),
    )
    first = counted.select(F.expr("stack(2, 'raw', raw, 'complete', complete) as (stage, row_count)"))
    joins = joined_row_counts(transactions, accounts, customers).select(
        F.expr("stack(2, 'with_account', with_account, 'ledger', ledger) as (stage, row_count)")
    )
    return first.unionByName(joins).select("stage", F.col("row_count").cast("bigint").alias("row_count"))
