"""Incremental upkeep of the monthly deposit and withdrawal report.

The stored report is partitioned by year_month.  Merging a new batch of
ledger rows touches only the months the batch has rows for: the stored rows
of those months are read (partition pruning skips the others), the batch's
totals are added per (account_id, year_month), and the result replaces just
those month partitions (dynamic partition overwrite).  Groups the batch does
not touch keep their values, and months it does not touch are not rewritten
at all.  Late, old-dated rows simply touch old months.

Because sums are additive, merging the batches of any split of the
transactions in any order gives exactly the report over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import monthly_flows
from ledgerline.sources.parquet import has_files
from ledgerline.sources.sinks import write_table

FLOW_COLUMNS = ["account_id", "year_month", "total_deposit", "total_withdrawal"]
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


def write_monthly_flows(flows: DataFrame, path: str) -> None:
    """Store a monthly flows report at ``path``, partitioned by year_month, replacing it."""
    write_table(flows.select(*FLOW_COLUMNS), path, partition_by=["year_month"])


def read_monthly_flows(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly flows report, in report column order."""
    return spark.read.parquet(path).select(*FLOW_COLUMNS)


def merge_monthly_flows(spark: SparkSession, path: str, batch_ledger: DataFrame, work_path: str) -> DataFrame:
    """Upsert the totals of ``batch_ledger`` into the report stored at ``path``.

    ``work_path`` belongs to the batch.  The merged months are written there
    in full before the stored report changes.  If a merge stopped, run it
    again with the same ``work_path``: months that were merged already are
    only put in place, so the batch never counts twice.  Returns the stored
    report read back.
    """
    batch_path, merged_path, ready_path = (f"{work_path}/{part}" for part in ("batch", "merged", "ready"))
    if not has_files(spark, ready_path):
        write_table(monthly_flows(batch_ledger, "account_id").select(*FLOW_COLUMNS), batch_path)
        batch = spark.read.parquet(batch_path)
        months = [row[0] for row in batch.select("year_month").distinct().collect()]  # one row per calendar month
        merged = (
            read_monthly_flows(spark, path)
            .where(F.col("year_month").isin(months))
            .unionByName(batch)
            .groupBy("account_id", "year_month")
            .agg(
                F.sum("total_deposit").cast("decimal(28,2)").alias("total_deposit"),
                F.sum("total_withdrawal").cast("decimal(28,2)").alias("total_withdrawal"),
            )
        )
        write_table(merged.select(*FLOW_COLUMNS), merged_path, partition_by=["year_month"])
        write_table(spark.range(1), ready_path)
    write_table(read_monthly_flows(spark, merged_path), path, partition_by=["year_month"], options=_DYNAMIC)
    return read_monthly_flows(spark, path)
