"""Reports on how single accounts develop over time: month-end balances and unusual amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import ZERO_MONEY, month_key, sum_of_type
from ledgerline.operators.cleaning import complete_rows
from ledgerline.operators.quality import ledger_rows_per_account
from ledgerline.plans.ledger import clean_transactions, enriched_accounts
from ledgerline.plans.queries import LEDGER_CTE
from ledgerline.plans.tables import load, load_sources
from ledgerline.schemas import LEDGER_COLUMNS

MONTH_END_BALANCES_SQL = f"""WITH {LEDGER_CTE},
moves AS (SELECT DISTINCT * FROM t),
owned AS (SELECT DISTINCT account_id, customer_id, account_type, balance FROM a),
months AS (SELECT strftime(unnest(generate_series(date_trunc('month', min(transaction_date)),
             date_trunc('month', max(transaction_date)), INTERVAL 1 MONTH)), '%Y-%m') AS year_month FROM moves),
net AS (SELECT account_id, strftime(transaction_date, '%Y-%m') AS year_month,
    sum(CASE lower(transaction_type) WHEN 'deposit' THEN amount WHEN 'withdrawal' THEN -amount ELSE 0 END) AS n
  FROM moves GROUP BY 1, 2)
SELECT o.*, m.year_month, CAST(coalesce(n, 0) AS DECIMAL(28,2)) AS net_flow,
  CAST(balance - coalesce((SELECT sum(l.n) FROM net l WHERE l.account_id = o.account_id
    AND l.year_month > m.year_month), 0) AS DECIMAL(28,2)) AS closing_balance
FROM owned o CROSS JOIN months m LEFT JOIN net ON net.account_id = o.account_id AND net.year_month = m.year_month"""

UNUSUAL_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTE},
daily AS (SELECT account_id, transaction_date AS day, sum(amount) AS s, count(*) AS n FROM ledger GROUP BY 1, 2),
history AS (SELECT d.account_id, d.day, sum(h.s) AS s, sum(h.n) AS n FROM daily d JOIN daily h
  ON h.account_id = d.account_id AND h.day BETWEEN d.day - INTERVAL 90 DAY AND d.day - INTERVAL 1 DAY GROUP BY 1, 2)
SELECT l.*, CAST(n AS BIGINT) AS history_rows,
  CAST(CAST((2 * CAST(s * 1000000 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) AS history_mean
FROM ledger l JOIN history h ON h.account_id = l.account_id AND h.day = l.transaction_date
WHERE n >= 5 AND s > 0 AND l.amount * n > 10 * s"""


def month_end_balances(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account's balance at the end of every month, worked back from its current balance.

    Complete rows count, and rows equal in every column count once.  Every
    account row gets one row per month from the first to the last complete
    transaction, with the month's deposits less withdrawals as ``net_flow``.
    ``closing_balance`` is the current balance less the flows of all later
    months.

    Transactions are summed per account and month before they meet the
    accounts, so an account brings at most one value per month to the join.
    Each month adds up the later ones of these values itself, so the rows of
    all accounts and months are never sorted.
    """
    moves = complete_rows(transactions).distinct()
    net = (sum_of_type("deposit") - sum_of_type("withdrawal")).cast("decimal(28,2)")
    flows = (
        moves.groupBy("account_id", month_key().alias("month"))
        .agg(net.alias("net"))
        .groupBy("account_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("month", "net"))).alias("flows"))
    )
    # One row: the first day of every month that the transactions span.
    first, last = (F.trunc(pick("transaction_date"), "month") for pick in (F.min, F.max))
    months = complete_rows(transactions).agg(F.sequence(first, last, F.expr("interval 1 month")).alias("months"))
    account = ["account_id", "customer_id", "account_type", "balance"]

    def and_later(total: Column, flow: Column) -> Column:
        return F.when(flow["key"] > F.col("year_month"), total + flow["value"]).otherwise(total).cast("decimal(38,2)")

    later = F.aggregate(F.map_entries("flows"), F.lit(ZERO_MONEY).cast("decimal(38,2)"), and_later)
    return (
        complete_rows(accounts)
        .select(*account)
        .distinct()
        .join(flows, "account_id", "left")
        .withColumn("month", F.explode(months.scalar()))
        .withColumn("year_month", month_key("month"))
        .withColumn("net_flow", F.coalesce(F.try_element_at("flows", F.col("year_month")), F.lit(ZERO_MONEY)).cast("decimal(28,2)"))
        .withColumn("later", F.coalesce(later, F.lit(ZERO_MONEY)))
        .select(*account, "year_month", "net_flow", (F.col("balance") - F.col("later")).cast("decimal(28,2)").alias("closing_balance"))
    )


def unusual_transactions(
    tables: Mapping[str, DataFrame], *, days: int = 90, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Ledger rows whose amount is more than ``factor`` times what their account usually moves.

    A row is held against the account's ledger rows of the ``days`` days
    before its own date.  It needs at least ``min_rows`` of them and a mean
    above zero.  Adds ``history_rows`` and ``history_mean`` to the ledger's
    columns.

    The history is summed per account and day first, so the window sorts one
    row per day even for a clearing account, whose transactions then join by
    account and day.  Every transaction of an account has the same number of
    ledger rows, so the mean needs no join; only the rows found are joined.
    """
    transactions = clean_transactions(tables["transactions"]).withColumn("day", F.unix_date(F.to_date("transaction_date")))
    before = Window.partitionBy("account_id").orderBy("day").rangeBetween(-days, -1)
    history = (
        transactions.groupBy("account_id", "day")
        .agg(F.sum("amount").alias("moved"), F.count(F.lit(1)).alias("rows"))
        .select("account_id", "day", F.sum("moved").over(before).alias("moved"), F.sum("rows").over(before).alias("rows"))
        .where("moved > 0")
    )
    found = transactions.join(history, ["account_id", "day"]).where(F.col("amount") * F.col("rows") > F.col("moved") * factor)
    times = ledger_rows_per_account(tables["accounts"], tables["customers"]).select("account_id", "ledger_rows")
    return (
        found.join(times, "account_id")
        .withColumn("history_rows", F.col("rows") * F.col("ledger_rows"))
        .where(F.col("history_rows") >= min_rows)
        .join(enriched_accounts(tables["accounts"], tables["customers"]), "account_id")
        .select(*LEDGER_COLUMNS, "history_rows", (F.col("moved") / F.col("rows")).cast("decimal(22,6)").alias("history_mean"))
    )


def folder_month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end balances of the folder's accounts."""
    return month_end_balances(load(spark, folder, "transactions"), load(spark, folder, "accounts"))


def folder_unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows of the folder that are far above their account's usual amounts."""
    return unusual_transactions(load_sources(spark, folder))
