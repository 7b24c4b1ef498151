"""How active accounts and customers are: bursts, typical amounts and active accounts over any period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import amount_class
from ledgerline.operators.quality import ledger_rows_per_account
from ledgerline.plans.ledger import build_ledger, clean_transactions
from ledgerline.plans.queries import LEDGER_CTE
from ledgerline.plans.tables import load_sources
from ledgerline.plans.workspace import run_folder
from ledgerline.sources.sinks import write_table

ACTIVITY_BURSTS_SQL = f"""WITH {LEDGER_CTE},
marked AS (SELECT account_id, CAST(transaction_date AS DATE) AS day, amount,
  coalesce(CAST(transaction_date AS DATE) - lag(CAST(transaction_date AS DATE)) OVER w > 3, false) AS starts FROM ledger
  WINDOW w AS (PARTITION BY account_id ORDER BY transaction_date)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY account_id ORDER BY day) AS piece FROM marked)
SELECT account_id, min(day) AS first_date, max(day) AS last_date, count(*) AS transaction_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM numbered GROUP BY account_id, piece HAVING count(*) >= 5"""

MEDIAN_PER_CUSTOMER_AND_CLASS_SQL = f"""WITH {LEDGER_CTE},
placed AS (SELECT customer_id, classification, amount, count(*) OVER g AS n,
    row_number() OVER (PARTITION BY customer_id, classification ORDER BY amount) AS place
  FROM classified WINDOW g AS (PARTITION BY customer_id, classification))
SELECT customer_id, classification, any_value(n) AS transaction_count,
  CAST(CAST(sum(CAST(amount * 100 AS HUGEINT)) * 10 // count(*) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(19,3)) AS median_amount
FROM placed WHERE place IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2"""

# The exact number of different accounts, which the estimates come near to.
ACTIVE_ACCOUNTS_ANY_PERIOD_SQL = f"""WITH {LEDGER_CTE},
active AS (SELECT DISTINCT year_month, account_id FROM ledger), months AS (SELECT DISTINCT year_month FROM active)
SELECT f.year_month AS from_month, t.year_month AS to_month, count(DISTINCT account_id) AS active_accounts
FROM months f JOIN months t ON f.year_month <= t.year_month JOIN active a ON a.year_month BETWEEN f.year_month AND t.year_month
GROUP BY 1, 2"""

#: Logarithm of a summary's size; at 14 an estimate is off by 0.8 percent usually and takes 12 KB.
SKETCH_SIZE = 14
#: Amounts, in the smallest unit of money, that the first step towards a median leaves open.
AMOUNT_RANGE = 65_536


def activity_bursts(tables: Mapping[str, DataFrame], *, gap_days: int = 3, min_rows: int = 5) -> DataFrame:
    """Stretches of at least ``min_rows`` ledger rows of an account without a pause of over ``gap_days`` days.

    An account's transactions are summed per day first, so the pauses are
    found over one row per day even for a clearing account.  Each of its
    transactions has the same number of ledger rows, which multiplies the
    counts and sums at the end.
    """
    days = (
        clean_transactions(tables["transactions"])
        .groupBy("account_id", F.to_date("transaction_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("moved"))
    )
    by_day = Window.partitionBy("account_id").orderBy("day")
    pause = F.datediff("day", F.lag("day").over(by_day)) > gap_days
    pieces = days.withColumn("pause", pause).withColumn("piece", F.count_if("pause").over(by_day))
    bursts = pieces.groupBy("account_id", "piece").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("rows").alias("rows"), F.sum("moved").alias("moved")
    )
    times = ledger_rows_per_account(tables["accounts"], tables["customers"])
    return (
        bursts.join(times, "account_id")
        .withColumn("transaction_count", F.col("rows") * F.col("ledger_rows"))
        .where(F.col("transaction_count") >= min_rows)
        .select(
            "account_id", "first_date", "last_date", "transaction_count",
            (F.col("moved") * F.col("ledger_rows")).cast("decimal(28,2)").alias("total_amount"),
        )
    )


def customer_medians(ledger: DataFrame) -> DataFrame:
    """Exact median amount of each customer's ledger rows per amount class, with their number.

    Equal amounts are counted together first.  Then the search narrows in two
    steps: counts per range of amounts tell in which range the middle lies,
    and only the amounts of that range are put in order.  No step sorts all
    amounts of a customer in one task.
    """
    group = ["customer_id", "classification"]
    unit = (F.col("amount") * 100).cast("decimal(20,0)")
    counted = (
        ledger.groupBy("customer_id", amount_class().alias("classification"), "amount")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("range", F.floor(unit / AMOUNT_RANGE))
    )
    in_order, whole = Window.partitionBy(*group).orderBy("range"), Window.partitionBy(*group)
    ranges = (
        counted.groupBy(*group, "range")
        .agg(F.sum("n").alias("n"))
        .withColumns({"upto": F.sum("n").over(in_order), "total": F.sum("n").over(whole)})
        # The places of the one or two rows in the middle.
        .withColumn("places", F.array_distinct(F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))))
        .withColumn("places", F.filter("places", lambda p: (p > F.col("upto") - F.col("n")) & (p <= F.col("upto"))))
        .where(F.size("places") > 0)
        .select(*group, "range", "total", "places", (F.col("upto") - F.col("n")).alias("before"))
    )
    within = Window.partitionBy(*group, "range").orderBy("amount")
    placed = counted.join(ranges, [*group, "range"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    hits = F.size(F.filter("places", lambda p: (p > F.col("upto") - F.col("n")) & (p <= F.col("upto"))))
    return (
        placed.withColumn("hits", hits)
        .where("hits > 0")
        .groupBy(*group)
        .agg(F.max("total").alias("transaction_count"), (F.sum(F.col("amount") * F.col("hits")) / F.sum("hits")).alias("median"))
        .select(*group, "transaction_count", F.col("median").cast("decimal(19,3)").alias("median_amount"))
    )


def write_month_summaries(ledger: DataFrame, path: str) -> None:
    """Store one summary of the active accounts per month: ``year_month`` and a ``sketch`` of fixed size."""
    write_table(ledger.groupBy("year_month").agg(F.hll_sketch_agg("account_id", SKETCH_SIZE).alias("sketch")), path)


def active_accounts(summaries: DataFrame) -> DataFrame:
    """About how many different accounts were active in each span of months, from stored summaries alone."""
    months = summaries.agg(F.collect_set("year_month")).scalar()
    spans = summaries.withColumn("months", months)
    spans = spans.withColumn("from_month", F.explode(F.filter("months", lambda m: m <= F.col("year_month"))))
    so_far = Window.partitionBy("from_month").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return spans.select(
        "from_month",
        F.col("year_month").alias("to_month"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("active_accounts"),
    )


def folder_activity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of activity of the folder's accounts."""
    return activity_bursts(load_sources(spark, folder))


def folder_customer_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's median amount per class over the folder's ledger."""
    return customer_medians(build_ledger(load_sources(spark, folder)))


def folder_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Active accounts in every span of months of the folder's ledger; its summaries go to a fresh folder."""
    path = f"{run_folder(spark, 'activity')}/months"
    write_month_summaries(build_ledger(load_sources(spark, folder)), path)
    return active_accounts(spark.read.parquet(path))
