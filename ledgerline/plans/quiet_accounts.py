"""Which accounts are about to go quiet, so that their owners can be contacted in time.

A logistic regression learns from the past: how the accounts looked at the start
of one period, and which of them had no transaction in it.  It is then applied
to the accounts as they look one period later.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.queries import build_ledger_query

#: Days without a transaction that make an account quiet.
PERIOD = 90
FEATURES = ["log_rows", "log_recent_rows", "log_days_since"]


def activity_before(ledger: DataFrame, start: date, period: int = PERIOD) -> DataFrame:
    """One row per account used before ``start``: its activity until then, and whether it was quiet in the period from there."""
    day = F.to_date("transaction_date")
    before = day < F.lit(start)
    return (
        ledger.groupBy("account_id")
        .agg(
            F.count_if(before).alias("n_rows"),
            F.count_if(before & (day >= F.lit(start - timedelta(period)))).alias("recent_rows"),
            F.max(F.when(before, day)).alias("last_day"),
            (F.count_if(~before & (day < F.lit(start + timedelta(period)))) == 0).alias("went_quiet"),
        )
        .where("n_rows > 0")
        .select(
            "account_id",
            "went_quiet",
            "n_rows",
            F.log1p("n_rows").alias("log_rows"),
            F.log1p("recent_rows").alias("log_recent_rows"),
            F.log1p(F.datediff(F.lit(start), "last_day")).alias("log_days_since"),
        )
    )


def quiet_account_risk(ledger: DataFrame, period: int = PERIOD) -> DataFrame:
    """``went_quiet`` and the predicted ``risk`` of it, for each account used before the ledger's last ``period`` days.

    Those last days serve only to tell which accounts went quiet; the risk is
    learned and computed from earlier rows.  Where these show no account that
    went quiet, or none that stayed active, there is nothing to learn, and the
    risk falls with the number of rows instead.
    """
    latest = ledger.agg(F.to_date(F.max("transaction_date"))).first()[0] or date(1970, 1, 1)
    start = latest - timedelta(period - 1)
    accounts = activity_before(ledger, start, period)
    past = activity_before(ledger, start - timedelta(period), period)
    outcomes = past.agg(F.count_if("went_quiet").alias("quiet"), F.count_if(~F.col("went_quiet")).alias("active")).first()
    if not outcomes.quiet or not outcomes.active:
        return accounts.select("account_id", "went_quiet", (1 / (1 + F.col("n_rows"))).alias("risk"))
    features = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = features.transform(past).select("features", F.col("went_quiet").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001).fit(examples)
    scored = model.transform(features.transform(accounts))
    return scored.select("account_id", "went_quiet", vector_to_array("probability")[1].alias("risk"))


def folder_quiet_account_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The risk of going quiet for each account in the folder's ledger."""
    return quiet_account_risk(build_ledger_query(spark, folder))
