"""Largest rows per group, with a total order so the answer never depends on partitioning.

Rows are ordered by amount from largest down, then by transaction_id in
plain string order, then by every other column in column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BEST = "__best"
_GROUP = "__group"


def _order_columns(df: DataFrame, amount: str, tie: str) -> list[str]:
    return [amount, tie] + [c for c in df.columns if c not in (amount, tie)]


def top_per_group(df: DataFrame, group: str, amount: str = "amount", tie: str = "transaction_id") -> DataFrame:
    """The single largest row of each ``group`` value, returned whole.

    A ``min`` over a struct led by the negated amount, null amounts last.
    Each task keeps one row per group, and so does the state of a stream, so
    the winner does not depend on arrival order.

    The group's value is collected as well: with a collecting function Spark
    looks the groups up in a hash table, and without one it sorts all rows
    by their group first.
    """
    order = _order_columns(df, amount, tie)
    fields = [F.col(amount).isNull().alias("none"), (-F.col(amount)).alias("k0"), *[F.col(c).alias(f"k{i}") for i, c in enumerate(order[1:], start=1)]]
    rest = [c for c in df.columns if c != group]
    payload = F.struct(*fields, F.struct(*[F.col(c) for c in rest]).alias("row"))
    best = df.groupBy(F.col(group).alias("__key")).agg(F.min(payload).alias(_BEST), F.collect_set(group).alias(_GROUP))
    found = {group: F.get(_GROUP, F.lit(0))} | {c: F.col(f"{_BEST}.row.{c}") for c in rest}
    return best.select(*[found[c].alias(c) for c in df.columns])


def top_k_per_group(
    df: DataFrame,
    group: str,
    k: int = 10,
    amount: str = "amount",
    tie: str = "transaction_id",
    rank_name: str = "rank",
) -> DataFrame:
    """The ``k`` largest rows of each ``group`` value, ranked 1..k.

    ``row_number`` under ``rank <= k`` lets Spark insert a per-partition
    group limit before the shuffle, so at most ``k`` rows per group leave
    each map task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _order_columns(df, amount, tie)
    w = Window.partitionBy(group).orderBy(F.col(order[0]).desc(), *[F.col(c).asc() for c in order[1:]])
    ranked = df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
    return ranked.select(group, rank_name, *[c for c in df.columns if c != group])
