"""Money that customers move between their own accounts.

Such a transfer is a withdrawal and a deposit, so the monthly flows count it as
outflow and as inflow.  Here each withdrawal is paired with an equal deposit
into another account of the same customer, dated at most a few days later.

Pairs with the fewest days between come first.  For a given number of days
every withdrawal and every deposit belongs to a single day of withdrawals, so
the days are settled independently of each other, in one round per number of
days.  Rows that a round pairs take no part in the next one.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import complete_rows
from ledgerline.plans.tables import load
from ledgerline.plans.workspace import run_folder
from ledgerline.sources.sinks import write_table

PAIR_SCHEMA = (
    "customer_id string, amount decimal(18,2), withdrawal_id string, withdrawal_account string, withdrawal_date date, "
    "deposit_id string, deposit_account string, deposit_date date, withdrawal_row long, deposit_row long"
)


def settle(withdrawals: Iterable, deposits: Iterable) -> Iterator[tuple]:
    """Pairs of equal amount and fixed dates, one by one: always the one with the smallest ids.

    Both sides come in the order of their ids.  Each item has
    ``transaction_id``, ``account_id`` and ``customers``.
    """
    queues: dict[str, deque] = {}
    for deposit in deposits:
        queues.setdefault(deposit.account_id, deque()).append(deposit)
    heads = [(queue[0].transaction_id, account) for account, queue in queues.items()]
    heapify(heads)

    def first_for(withdrawal) -> tuple[str, str] | None:
        passed = []
        while heads:
            head = heappop(heads)
            queue = queues[head[1]]
            if not queue or queue[0].transaction_id != head[0]:
                continue  # paired since
            passed.append(head)
            if head[1] != withdrawal.account_id and not set(withdrawal.customers).isdisjoint(queue[0].customers):
                break
        else:
            head = None
        for entry in passed:
            heappush(heads, entry)
        return head

    for _, same_id in groupby(withdrawals, lambda w: w.transaction_id):
        waiting = list(same_id)
        while found := [(head[0], w.account_id, head[1], i) for i, w in enumerate(waiting) if (head := first_for(w))]:
            _, _, account, i = min(found)
            yield waiting.pop(i), queues[account].popleft()
            if queues[account]:
                heappush(heads, (queues[account][0].transaction_id, account))


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs from rows sorted by owners, amount and day of withdrawal, deposits first, then by id."""
    rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
    for _, cell in groupby(rows, lambda r: (r.owners, r.amount, r.cell)):
        sides = {kind: list(side) for kind, side in groupby(cell, lambda r: r.kind)}
        pairs = [
            (min(set(w.customers) & set(d.customers)), w.amount)
            + (w.transaction_id, w.account_id, w.transaction_date, d.transaction_id, d.account_id, d.transaction_date, w.row, d.row)
            for w, d in settle(sides.get("withdrawal", ()), sides.get("deposit", ()))
        ]
        if pairs:
            yield pd.DataFrame(pairs)


def owner_groups(owners: DataFrame, folder: str) -> DataFrame:
    """Each ``account_id`` with its ``customers`` and the smallest customer that ``owners`` connect it with.

    Most accounts have one customer, who is the group.  Where accounts are
    shared, the customers take over the smallest name among those they share
    an account with, until no name changes.  The rounds are kept in ``folder``.
    """
    accounts = owners.groupBy("account_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customers"))
    write_table(accounts, f"{folder}/accounts")
    accounts = owners.sparkSession.read.parquet(f"{folder}/accounts")
    shared = accounts.where(F.size("customers") > 1).select(F.explode("customers").alias("customer"), "customers")
    names, changed = shared.groupBy("customer").agg(F.min(F.col("customers")[0]).alias("name")), True
    number = 0
    while changed:
        write_table(names, f"{folder}/names-{number}")
        names = owners.sparkSession.read.parquet(f"{folder}/names-{number}")
        # The smallest name on each shared account, for all its customers.
        named = shared.join(names, "customer")
        smallest = named.groupBy("customers").agg(F.min("name").alias("name"))
        newer = smallest.select(F.explode("customers").alias("customer"), "name").groupBy("customer").agg(F.min("name").alias("name"))
        changed = not newer.join(names, ["customer", "name"], "left_anti").isEmpty()
        names, number = newer, number + 1
    first = F.col("customers")[0]
    return accounts.join(names, first == F.col("customer"), "left").select("account_id", "customers", F.coalesce("name", first).alias("owners"))


def with_counterpart(moves: DataFrame) -> DataFrame:
    """The rows whose owners moved the same amount in both directions and in several accounts, on whatever days.

    No other row can be paired.  Few remain, as most amounts occur once.
    """
    same = Window.partitionBy("owners", "amount")
    differ = [F.min(column).over(same) != F.max(column).over(same) for column in ("kind", "account_id")]
    return moves.withColumn("paired", differ[0] & differ[1]).where("paired").drop("paired")


def internal_transfers(transactions: DataFrame, accounts: DataFrame, folder: str, *, days: int = 3) -> DataFrame:
    """One row per withdrawal that an equal deposit into another account of the customer follows within ``days`` days.

    Complete rows count, those equal in every column once.  Each takes part in
    one pair at most.  Pairs are settled by the days between, then the date
    and id of the withdrawal, then the id of the deposit.  ``customer_id`` is
    the smallest customer of both accounts.  Intermediate tables go to
    ``folder``.
    """
    spark = transactions.sparkSession
    grouped = owner_groups(complete_rows(accounts).select("account_id", "customer_id"), f"{folder}/owners")
    # Who has one account can't move money to another.
    several = grouped.groupBy("owners").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("owners")
    kind = F.lower("transaction_type")
    moves = complete_rows(transactions).where((F.col("amount") > 0) & kind.isin("deposit", "withdrawal")).distinct()
    moves = with_counterpart(moves.join(grouped.join(several, "owners"), "account_id").withColumn("kind", kind))
    write_table(moves.withColumn("row", F.monotonically_increasing_id()).drop("transaction_type"), f"{folder}/moves")
    left = spark.read.parquet(f"{folder}/moves")
    for between in range(days + 1):
        cell = F.when(F.col("kind") == "deposit", F.date_sub("transaction_date", between)).otherwise(F.col("transaction_date"))
        key = ["owners", "amount", "cell"]
        in_order = left.withColumn("cell", cell).repartition(*key).sortWithinPartitions(*key, "kind", "transaction_id", "account_id")
        write_table(in_order.mapInPandas(_settled, PAIR_SCHEMA), f"{folder}/pairs/days={between}")
        pairs = spark.read.parquet(f"{folder}/pairs/days={between}")
        left = left.join(pairs.select(F.explode(F.array("withdrawal_row", "deposit_row")).alias("row")), "row", "left_anti")
    return spark.read.parquet(f"{folder}/pairs").drop("withdrawal_row", "deposit_row", "days")


def folder_internal_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers between the folder's accounts of one customer."""
    return internal_transfers(load(spark, folder, "transactions"), load(spark, folder, "accounts"), run_folder(spark, "transfers"))
