"""Fraud alerts at the moment a transaction arrives.

An alert compares a transaction with what its account had moved until then:
rows that arrived before it and are dated within some days before its own date.
Rows that arrive later never change an alert, so alerts are appended once and
stay.

The state of an account is the number and sum of its rows per day, so it grows
with the days on which the account was used, not with its rows.  Days are never
dropped, as a late row may still be compared with any of them.  A micro-batch's
rows of one account meet in one task; bound them with the number of files per
micro-batch.

Most accounts bring a row or two to a micro-batch, and starting Python for each
of them would take far longer than judging its rows.  So accounts are dealt into
a fixed number of groups, and the accounts of a group share one state.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerline.functions.columns import all_present
from ledgerline.schemas import TRANSACTIONS

COLUMNS = ["file_name", "line_no", *TRANSACTIONS.names]
#: Groups that the accounts are dealt into.  A stream's checkpoint holds a state for each, so the number must not change.
GROUPS = 512
#: A JSON object: per account, a list of days since 1970, each with its number of rows and sum of cents.
STATE = "history string"


def _mean(cents: int, rows: int) -> Decimal:
    """The mean of positive amounts, rounded half-up to six decimals."""
    return Decimal((2 * cents * 10_000 + rows) // (2 * rows)).scaleb(-6)


def arrival_alerts(transactions: DataFrame, *, days: int = 90, factor: int = 10, least_rows: int = 5) -> DataFrame:
    """The rows of a stream that lie far above their account's history at their arrival.

    ``transactions`` is a stream of typed rows with the ``file_name`` and
    ``line_no`` they came from.  Files arrive in the order of their names; rows
    of one micro-batch are put in that order here.  A row raises an alert if
    its account's rows that arrived earlier and are dated 1 to ``days`` days
    before it are at least ``least_rows``, have a mean above zero, and its own
    amount is more than ``factor`` times that mean.  Adds ``history_rows`` and
    ``history_mean``.  Rows with a null are ignored; repeated rows count each
    time.
    """

    def before(past: dict[int, tuple[int, int]], day: int) -> tuple[int, int]:
        first = day - days
        if len(past) < days:
            history = [moved for d, moved in past.items() if first <= d < day]
        else:
            history = [past[d] for d in range(first, day) if d in past]
        return sum(n for n, _ in history), sum(c for _, c in history)

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = json.loads(state.get[0]) if state.exists else {}
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["file_name", "line_no"], ignore_index=True)
        alerts, seen = [], {}
        for at, (account, day, cents) in enumerate(zip(rows["account_id"].tolist(), rows["day"].tolist(), rows["cents"].tolist())):
            if account not in seen:
                seen[account] = {d: (n, total) for d, n, total in kept.get(account, ())}
            past = seen[account]
            n, total = before(past, day)
            if n >= least_rows and total > 0 and cents * n > factor * total:
                alerts.append((at, n, _mean(total, n)))
            n, total = past.get(day, (0, 0))
            past[day] = (n + 1, total + cents)
        kept |= {account: [(d, *moved) for d, moved in past.items()] for account, past in seen.items()}
        state.update((json.dumps(kept, separators=(",", ":")),))
        if alerts:
            places, counts, means = zip(*alerts)
            yield rows.loc[list(places), COLUMNS].assign(history_rows=counts, history_mean=means)

    complete = transactions.where(all_present(COLUMNS)).select(
        *COLUMNS, F.unix_date("transaction_date").alias("day"), (F.col("amount") * 100).cast("bigint").alias("cents")
    )
    found = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in complete.schema if f.name in COLUMNS)
    grouped = complete.withColumn("accounts", F.pmod(F.xxhash64("account_id"), F.lit(GROUPS)))
    return grouped.groupBy("accounts").applyInPandasWithState(
        judge, f"{found}, history_rows bigint, history_mean decimal(22,6)", STATE, "append", GroupStateTimeout.NoTimeout
    )
