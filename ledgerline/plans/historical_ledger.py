"""The ledger with each account as it was on the day of the transaction.

The staged accounts hold one undated row each, so reports on old months show
today's owner, type and balance.  A dated history of the accounts gives every
transaction the version in force on its day.

Which version that is depends on the account and the day alone.  So only the
distinct pairs of both are sorted together with the versions, and each takes
the last version before it.  An account has no more of these than days, even if
it holds a large share of all transactions; those join by account and day, and
spread over as many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import complete_rows
from ledgerline.plans.ledger import clean_customers, clean_transactions
from ledgerline.plans.queries import LEDGER_CTE
from ledgerline.plans.tables import load, table_path
from ledgerline.schemas import ACCOUNT_VERSIONS, LEDGER_COLUMNS
from ledgerline.sources.parquet import read_table

HISTORICAL_LEDGER_SQL = f"""WITH {LEDGER_CTE},
held AS (SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS valid_to FROM account_versions)
SELECT c.customer_id, t.account_id, t.transaction_id, CAST(t.transaction_date AS TIMESTAMP) AS transaction_date, t.amount,
  t.transaction_type, strftime(t.transaction_date, '%Y-%m') AS year_month, h.account_type, h.balance, c.customer_name,
  CAST(c.join_date AS TIMESTAMP) AS join_date, h.valid_from
FROM t JOIN held h ON h.account_id = t.account_id AND h.valid_from <= t.transaction_date
    AND (h.valid_to IS NULL OR t.transaction_date < h.valid_to)
  JOIN c ON c.customer_id = h.customer_id
WHERE h.account_type IS NOT NULL AND h.balance IS NOT NULL"""


def versions_in_force(days: DataFrame, versions: DataFrame) -> DataFrame:
    """The version of each ``account_id`` in force on each ``day``, the latest from that day or before.

    A pair without such a version is left out.  The choice does not look at
    nulls in the version's columns.
    """
    described = F.struct(*[c for c in versions.columns if c != "account_id"])
    both = versions.select("account_id", F.col("valid_from").alias("day"), described.alias("version")).unionByName(
        days.select("account_id", "day"), allowMissingColumns=True
    )
    # A version counts from its first day on, so it comes before that day's transactions.
    so_far = Window.partitionBy("account_id").orderBy("day", F.col("version").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("in_force", F.last("version", ignorenulls=True).over(so_far))
    return found.where("version is null and in_force is not null").select("account_id", "day", "in_force.*")


def historical_ledger(transactions: DataFrame, versions: DataFrame, customers: DataFrame) -> DataFrame:
    """Complete transactions with the account version of their day and its owner; adds ``valid_from`` to the ledger's columns.

    A transaction whose version has a null is left out, as is one older than
    its account's first version.  Repeated transactions and customers multiply
    rows.
    """
    dated = clean_transactions(transactions).withColumn("day", F.to_date("transaction_date"))
    in_force = complete_rows(versions_in_force(dated.select("account_id", "day").distinct(), versions))
    owners = in_force.join(clean_customers(customers), "customer_id")
    return dated.join(owners, ["account_id", "day"]).select(*LEDGER_COLUMNS, "valid_from")


def folder_historical_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ledger with each account as it was."""
    versions = read_table(spark, table_path(folder, "account_versions"), ACCOUNT_VERSIONS)
    return historical_ledger(load(spark, folder, "transactions"), versions, load(spark, folder, "customers"))
