"""Incremental upkeep of the six published reports as deliveries of any source table arrive.

A store is a folder that keeps, next to the reports, the complete rows
delivered so far, so that a transaction can enter the reports when its
account or customer arrives later.  Every delivery has a number, and each of
its parts lies in a folder of that number:

* ``transactions``, ``accounts``, ``customers``: its complete rows;
* ``owners``: pairs of account and customer that it completes;
* ``classified_data``: ledger rows that it adds.

The first two kinds are dealt into buckets by the key that later deliveries look
them up by: transactions and owners by account, accounts and customers by
customer.  A delivery reads only the buckets of its own keys, so one new account
makes it read one bucket of the transactions, however long their history is.

The monthly flows have a row per account and month.  A delivery writes a new
version of the buckets that its ledger rows fall in, and leaves the others.
The other four reports are small.  They are sums and maxima, so the new ledger
rows are merged into the stored report, and the result goes to the slot that
readers do not use (two slots take turns).

The last write, to ``finished``, makes a delivery count.  A delivery that stopped
before it left only parts that nobody reads, and the next one replaces them.

One delivery at a time may update a store.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerline.concurrency import run_concurrently
from ledgerline.operators.aggregates import monthly_balances, monthly_flows, weekly_counts
from ledgerline.operators.cleaning import classify, complete_rows, dates_to_timestamps
from ledgerline.operators.ranking import top_per_group
from ledgerline.plans.ledger import clean_transactions, join_owners
from ledgerline.plans.reports import PUBLISHED_REPORTS
from ledgerline.schemas import ACCOUNTS, CUSTOMERS, SCHEMAS
from ledgerline.sources.parquet import has_files
from ledgerline.sources.sinks import write_table

#: Buckets of a stored table.  All deliveries of a store need the same number.
BUCKETS = 64
# The column by which each stored table is dealt into buckets.
BUCKETED_BY = {
    "transactions": "account_id",
    "owners": "account_id",
    "accounts": "customer_id",
    "customers": "customer_id",
    "total_deposits_withdrawals": "account_id",
}
NUMBER, BUCKET = StructField("number", IntegerType()), StructField("bucket", IntegerType())
# An account with its customer.
OWNERS = StructType([*ACCOUNTS, *[f for f in CUSTOMERS if f.name != "customer_id"]])
FLOW_KEYS = ["account_id", "year_month"]
# Columns that identify a row of each small report whose other columns are sums.
SUMMED = {
    "total_balance_by_account_type": ["account_type", "year_month"],
    "weekly_aggregates": ["classification", "week_number"],
    "customer_totals": ["customer_id"],
}


def _finished(spark: SparkSession, store: str) -> list[Row]:
    """delivery_id, number and touched buckets of each finished delivery, in order."""
    if not has_files(spark, f"{store}/finished"):
        return []
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{store}/finished").collect()
    return sorted(rows, key=lambda row: row["number"])


def _part(store: str, name: str, number: int) -> str:
    return f"{store}/{name}/number={number}"


def _bucket(name: str) -> Column:
    return F.pmod(F.xxhash64(BUCKETED_BY[name]), F.lit(BUCKETS)).cast("int")


def _buckets_of(rows: DataFrame, name: str) -> list[int]:
    """The buckets of the stored table ``name`` that can hold matches for the rows."""
    return [row["bucket"] for row in rows.select(_bucket(name).alias("bucket")).distinct().collect()]


def _write_part(rows: DataFrame, store: str, name: str, number: int) -> None:
    """Write a delivery's part of a table by bucket; Spark splits one that is much larger than the others."""
    dealt = rows.withColumn("bucket", _bucket(name)).hint("rebalance", "bucket")
    write_table(dealt, _part(store, name, number), partition_by=["bucket"])


def _read_part(spark: SparkSession, store: str, name: str, number: int, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema, BUCKET])).parquet(_part(store, name, number)).drop("bucket")


def _delivered(spark: SparkSession, store: str, name: str, last: int, schema: StructType, matching: DataFrame) -> DataFrame:
    """Stored rows of deliveries 1 to ``last``, from the buckets that can match the rows of ``matching``."""
    stored = spark.read.schema(StructType([*schema, NUMBER, BUCKET])).parquet(f"{store}/{name}")
    return stored.where((F.col("number") <= last) & F.col("bucket").isin(_buckets_of(matching, name))).drop("number", "bucket")


def _stored_flows(spark: SparkSession, store: str, finished: list[Row], buckets: list[int] | None = None) -> DataFrame | None:
    """The monthly flows of the given buckets, or all, each in its latest finished version; None if there are none."""
    latest = {bucket: row["number"] for row in finished for bucket in row["buckets"]}
    name = "total_deposits_withdrawals"
    paths = [f"{_part(store, name, number)}/bucket={b}" for b, number in latest.items() if buckets is None or b in buckets]
    return spark.read.parquet(*paths) if paths else None


def _slot(store: str, name: str, number: int) -> str:
    return f"{store}/reports-{number % 2}/{name}"


def _added(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of both tables summed per key, in the columns and types of ``new``."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in new.schema if f.name not in keys]
    return stored.unionByName(new).groupBy(*keys).agg(*sums)


def _ledger(transactions: DataFrame, owners: DataFrame) -> DataFrame:
    return join_owners(clean_transactions(transactions), dates_to_timestamps(owners, CUSTOMERS))


def _write_new_rows(spark: SparkSession, store: str, number: int, delivery: Mapping[str, DataFrame]) -> DataFrame:
    """Store the delivery's complete rows and the classified ledger rows that they add; the latter read back.

    New ledger rows come from new transactions with any owner, and from
    earlier transactions whose owner is new.
    """

    def store_rows(name: str) -> None:
        rows = delivery.get(name)
        rows = spark.createDataFrame([], SCHEMAS[name]) if rows is None else rows.select(*SCHEMAS[name].names)
        _write_part(complete_rows(rows), store, name, number)

    run_concurrently([lambda n=name: store_rows(n) for name in SCHEMAS])
    new = {name: _read_part(spark, store, name, number, SCHEMAS[name]) for name in SCHEMAS}

    def stored(name: str, last: int, matching: DataFrame) -> DataFrame:
        return _delivered(spark, store, name, last, SCHEMAS.get(name, OWNERS), matching)

    owners = new["accounts"].join(stored("customers", number, new["accounts"]), "customer_id").unionByName(
        stored("accounts", number - 1, new["customers"]).join(new["customers"], "customer_id")
    )
    _write_part(owners.select(*OWNERS.names), store, "owners", number)
    new_owners = _read_part(spark, store, "owners", number, OWNERS)

    added = _ledger(new["transactions"], stored("owners", number, new["transactions"]))
    completed = _ledger(stored("transactions", number - 1, new_owners), new_owners)
    write_table(classify(added.unionByName(completed)), _part(store, "classified_data", number))
    return spark.read.parquet(_part(store, "classified_data", number))


def _merge_flows(spark: SparkSession, store: str, number: int, classified: DataFrame, finished: list[Row]) -> list[int]:
    """Write new versions of the flows' buckets that the new ledger rows fall in; the buckets."""
    name = "total_deposits_withdrawals"
    buckets = _buckets_of(classified, name)
    rows, stored = monthly_flows(classified), _stored_flows(spark, store, finished, buckets)
    _write_part(rows if stored is None else _added(stored, rows, FLOW_KEYS), store, name, number)
    return buckets


def add_delivery(spark: SparkSession, store: str, delivery_id: str, delivery: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Bring the six reports in ``store`` up to date with one delivery, and return them.

    ``delivery`` holds rows of any of 'transactions', 'accounts' and
    'customers'.  After it every report equals the one over all rows
    delivered so far; repeated rows count each time.  A ``delivery_id`` that
    is finished changes nothing, and one that stopped part way can be handed
    in again.  The store starts empty.
    """
    finished = _finished(spark, store)
    if delivery_id not in [row["delivery_id"] for row in finished]:
        number = len(finished) + 1
        classified = _write_new_rows(spark, store, number, delivery)
        new = {
            "total_balance_by_account_type": monthly_balances(classified),
            "weekly_aggregates": weekly_counts(classified),
            "customer_totals": classified.groupBy("customer_id").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("rows")),
            "largest_transactions": top_per_group(classified, "classification"),
        }

        def merge(name: str) -> None:
            rows = new[name]
            if number > 1:
                stored = spark.read.parquet(_slot(store, name, number - 1))
                rows = _added(stored, rows, SUMMED[name]) if name in SUMMED else top_per_group(stored.unionByName(rows), "classification")
            write_table(rows, _slot(store, name, number))

        flows = lambda: _merge_flows(spark, store, number, classified, finished)
        buckets = run_concurrently([flows, *[lambda n=name: merge(n) for name in new]])[0]
        totals = spark.read.parquet(_slot(store, "customer_totals", number))
        averages = totals.select("customer_id", (F.col("total") / F.col("rows")).cast("decimal(22,6)").alias("avg_transaction_amount"))
        write_table(averages, _slot(store, "avg_transaction_per_customer", number))
        done = spark.createDataFrame([(delivery_id, number, buckets)], "delivery_id string, number int, buckets array<int>")
        write_table(done.coalesce(1), f"{store}/finished/delivery-{number}")
    return read_reports(spark, store)


def read_reports(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The six reports over every finished delivery of ``store``."""
    finished = _finished(spark, store)
    last = finished[-1]["number"]
    ledger_rows = spark.read.parquet(f"{store}/classified_data").where(F.col("number") <= last).drop("number")
    flows = _stored_flows(spark, store, finished)
    reports = {
        "classified_data": ledger_rows,
        "total_deposits_withdrawals": monthly_flows(ledger_rows) if flows is None else flows,
    }
    return reports | {name: spark.read.parquet(_slot(store, name, last)) for name in PUBLISHED_REPORTS if name not in reports}
