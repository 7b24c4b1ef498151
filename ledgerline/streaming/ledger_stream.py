"""Structured Streaming versions of the ledger and its reports.

Transactions arrive as files in a landing folder (Parquet, or raw CSV
deliveries); accounts and customers are static tables.  Each micro-batch of
complete transactions is joined to the enriched accounts by the batch rules,
so once every file has arrived the streamed results equal the batch ones.
Size micro-batches with ``max_files_per_trigger``.

Sinks and progress:

* Row streams (ledger, classified rows, staged CSV rows) append to a Parquet
  file sink.  Its metadata log, written with the query's checkpoint, makes
  the output exactly-once across stops and restarts: readers of the folder
  see only committed files.
* Aggregated reports keep their running sums, counts and current winners in
  Spark's RocksDB state store (checkpointed).  It lies on local disk, so the
  number of groups isn't bound by executor memory.  A query that already has a
  checkpoint keeps the store it began with.  They emit changed groups in update mode,
  and write each micro-batch's changes to ``<changes>/epoch=<id>``.  A
  replayed epoch overwrites its own folder, so the changelog is idempotent;
  ``read_latest`` resolves the newest version of each group.
* No watermark is set unless asked for, so no row is ever dropped for
  lateness.  ``monthly_flows_finalised`` is the variant that finalises
  months behind a watermark and drops rows that arrive too late.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import sum_of_type
from ledgerline.plans.ledger import clean_transactions, enriched_accounts, join_owners
from ledgerline.schemas import TRANSACTIONS
from ledgerline.sources.csv import CSV_OPTIONS, amounts_as_text, typed_amounts
from ledgerline.sources.sinks import COMPACT, write_table

EPOCH = "epoch"
# Queries keep their state in RocksDB, and write only what a micro-batch changes of it.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_transactions(spark: SparkSession, landing: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet transaction files landing in ``landing``, declared schema applied."""
    reader = spark.readStream.schema(TRANSACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def read_transaction_csv(spark: SparkSession, landing: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw transaction CSV files landing in ``landing``, typed by the batch CSV rules."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(amounts_as_text(TRANSACTIONS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return typed_amounts(reader.csv(landing), TRANSACTIONS)


def ledger_stream(
    transactions: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    *,
    owners_path: str | None = None,
) -> DataFrame:
    """Ledger rows of a transaction stream, joined to the static accounts and customers.

    The static side is the complete accounts joined to their complete
    customers.  A stream-static join re-evaluates the static side's plan in
    every micro-batch, so with ``owners_path`` that join runs once, here,
    and is written to ``owners_path`` (replacing it); each micro-batch then
    only scans that table.  No watermark: late rows are kept.

    Append these rows to a table and let the aggregating streams read that:
    they then hold no join, and each micro-batch of this stream is planned
    adaptively, which splits a hot account.
    """
    owners = enriched_accounts(accounts, customers)
    if owners_path:
        write_table(owners, owners_path)
        owners = transactions.sparkSession.read.parquet(owners_path)
    return join_owners(clean_transactions(transactions), owners)


def read_ledger(spark: SparkSession, table: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the rows that :func:`ledger_stream` appends to ``table``, which must exist."""
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Change settings of the session for the time of a block; a streaming query copies them when it starts."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def append_to_table(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a row stream to the Parquet table at ``sink``, exactly once per row."""
    writer = rows.writeStream.format("parquet").outputMode("append").options(**COMPACT).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with session_settings(rows.sparkSession, STATE_ON_DISK):
        return _trigger(writer, available_now, interval).start(sink)


def upsert_changes(
    report: DataFrame,
    changes: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode; each epoch's changed groups go to their own folder."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").options(**COMPACT).parquet(f"{changes}/{EPOCH}={epoch_id}")

    writer = report.writeStream.outputMode("update").foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    with session_settings(report.sparkSession, STATE_ON_DISK):
        return _trigger(writer, available_now, interval).start()


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in log.columns if c not in (*keys, EPOCH)]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values], F.col(EPOCH)), F.col(EPOCH)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col(f"_v.{EPOCH}").alias(EPOCH))


def read_latest(spark: SparkSession, changes: str, keys: Sequence[str], *, snapshot: str | None = None) -> DataFrame:
    """The newest version of each group in a changelog written by ``upsert_changes``.

    With ``snapshot`` (written by ``snapshot_latest``) only the epochs after
    the snapshot are read from the changelog.
    """
    log = spark.read.parquet(changes)
    if snapshot:
        base = spark.read.parquet(snapshot)
        upto = base.agg(F.max(EPOCH)).first()[0]
        log = base.unionByName(log.where(F.col(EPOCH) > upto)) if upto is not None else log
    return _latest(log, keys).drop(EPOCH)


def snapshot_latest(spark: SparkSession, changes: str, keys: Sequence[str], destination: str) -> DataFrame:
    """Write the newest version of each group, with the epoch it came from, to ``destination``.

    Later reads pass it as ``read_latest(snapshot=...)`` and skip every epoch
    it already covers, so reading a long-running changelog stays cheap.
    Returns the snapshot read back.
    """
    write_table(_latest(spark.read.parquet(changes), keys), destination)
    return spark.read.parquet(destination)


def monthly_flows_finalised(ledger: DataFrame, lateness: str = "31 days") -> DataFrame:
    """Deposits and withdrawals per account per month, emitted once a month is final.

    A month is final when the newest transaction date is ``lateness`` past the
    month's end.  Its totals are then emitted (append mode), and rows of it
    that arrive later are dropped.

    The watermark follows the transaction dates.  Spark closes groups by a key
    column that is marked as event time, which here is the month's end.
    """
    month_end = F.add_months(F.date_trunc("month", F.col("transaction_date")), 1).cast("timestamp")
    return (
        ledger.withWatermark("transaction_date", lateness)
        .withColumn("month_end", month_end.alias("month_end", metadata={"spark.watermarkDelayMs": 0}))
        .groupBy("account_id", "month_end")
        .agg(sum_of_type("deposit").alias("total_deposit"), sum_of_type("withdrawal").alias("total_withdrawal"))
        .select(
            "account_id",
            F.date_format(F.add_months("month_end", -1), "yyyy-MM").alias("year_month"),
            "total_deposit",
            "total_withdrawal",
        )
    )
