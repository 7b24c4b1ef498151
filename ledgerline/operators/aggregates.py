"""Grouped reports over the ledger and the classified rows.

Every report is a single hash aggregation: Spark combines partial results on
the map side before the shuffle, so a heavy account or class reaches the
shuffle as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import ZERO_MONEY, iso_week, iso_week_year, sum_of_type


def monthly_flows(ledger: DataFrame, by: str = "account_id", *, normalise: bool = False) -> DataFrame:
    """Total deposits and withdrawals per ``by`` value per calendar month.

    Types are matched after lower-casing only (``normalise`` also trims
    them and folds full-width letters).  Rows of any other type still
    create their group, and a side without rows is ``0.00``.  Signs are
    kept.  Columns: ``by``, year_month, total_deposit, total_withdrawal.
    """
    return ledger.groupBy(by, "year_month").agg(
        sum_of_type("deposit", normalise=normalise).alias("total_deposit"),
        sum_of_type("withdrawal", normalise=normalise).alias("total_withdrawal"),
    )


def customer_activity(ledger: DataFrame) -> DataFrame:
    """Per customer and month: ledger rows, distinct accounts used, and net flow.

    net_flow is deposits minus withdrawals (types matched after
    lower-casing, as in ``monthly_flows``); other types count as rows only.
    It is one sum of signed amounts, as each account's month keeps its own in memory.
    """
    kind, amount = F.lower("transaction_type"), F.col("amount")
    signed = F.when(kind == "deposit", amount).when(kind == "withdrawal", -amount).otherwise(F.lit(ZERO_MONEY))
    return ledger.groupBy("customer_id", "year_month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.countDistinct("account_id").alias("accounts"),
        F.sum(signed).cast("decimal(28,2)").alias("net_flow"),
    )


def monthly_balances(ledger: DataFrame, grain: str = "transaction", *, normalise: bool = False) -> DataFrame:
    """Summed balance per account type per month.

    With ``grain='transaction'`` (the published report) every ledger row
    adds its account's balance, so an account counts once per transaction.
    With ``grain='account'`` each distinct (account_id, balance) of the
    group counts once.  With ``normalise`` account types are trimmed and
    lower-cased first, so 'Savings', ' savings' and 'savings' are one group.
    """
    if normalise:
        ledger = ledger.withColumn("account_type", F.lower(F.trim(F.col("account_type"))))
    if grain == "transaction":
        rows = ledger
    elif grain == "account":
        rows = ledger.select("account_type", "year_month", "account_id", "balance").distinct()
    else:
        raise ValueError(f"grain must be 'transaction' or 'account', not {grain!r}")
    return rows.groupBy("account_type", "year_month").agg(F.sum("balance").alias("total_balance"))


def customer_averages(ledger: DataFrame) -> DataFrame:
    """Mean transaction amount per customer, exact and rounded half-up to six places.

    Spark's decimal average keeps an exact sum and count and divides once.
    """
    return ledger.groupBy("customer_id").agg(F.avg("amount").alias("avg_transaction_amount"))


def weekly_counts(classified: DataFrame, with_year: bool = False, date_col: str = "transaction_date") -> DataFrame:
    """Rows per amount class per ISO week number.

    By default the year is not part of the group, so week 10 of every year
    is one group.  ``with_year=True`` keeps ISO week-numbering years apart.
    """
    keys = [F.col("classification")]
    if with_year:
        keys.append(iso_week_year(date_col).alias("iso_year"))
    keys.append(iso_week(date_col).alias("week_number"))
    return classified.groupBy(*keys).agg(F.count(F.lit(1)).alias("transaction_count"))


def class_counts_per_month(classified: DataFrame) -> DataFrame:
    """Rows and exact summed amount per amount class per calendar month."""
    return classified.groupBy("classification", "year_month").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    )


def approx_distinct_accounts(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct account_id values per month (HyperLogLog++ sketches).

    Sketches merge on the map side, so the shuffle carries one small sketch
    per month per map task.  ``rsd`` is the sketch's relative standard error.
    """
    return ledger.groupBy("year_month").agg(
        F.approx_count_distinct("account_id", rsd).cast("bigint").alias("approx_accounts")
    )


def approx_amount_quantiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per class (Greenwald-Khanna summaries).

    Each value is an amount that occurs in the class; its rank error is at
    most ``1/accuracy`` of the class's rows.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        classified.groupBy("classification")
        .agg(q.alias("_q"))
        .select(
            "classification",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
