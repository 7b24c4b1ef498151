"""Which columns identify a row, found from the rows themselves.

The sources declare no keys.  A set of columns counts as a key if almost no
rows share their values in it.  More columns only tell more rows apart, so the
search goes from single columns to larger sets and leaves out every set that
contains a key already found.  All sets of a size are counted together, and one
that is far from a key is settled by an eighth of its groups.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.tables import load_sources
from ledgerline.plans.workspace import run_folder
from ledgerline.sources.sinks import write_table

KEY_SCHEMA = "table_name string, key_columns string, different_rows bigint, shared_rows bigint"
#: One in so many groups of equal values is counted first.
PARTS = 8


def _same_values(columns: tuple[str, ...]) -> Column:
    """128 bits that are equal for rows with the same values in the columns; nulls equal each other."""
    # Hashes pass over nulls, so whether a value is null is hashed too.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("first"), F.xxhash64(F.lit(1), *values).alias("second"))


def shared_rows(rows: DataFrame, sets: list[tuple[str, ...]], limit: float) -> dict[tuple[str, ...], int]:
    """The sets of columns in which at most ``limit`` rows share their values with another row, with the number of such rows.

    Groups of equal values are dealt into a small and a large part.  A set whose
    small part alone holds too many rows is settled; both parts of the others are counted.
    """
    counted = dict.fromkeys(sets, 0)
    small = F.pmod("key.first", F.lit(PARTS)) == 0
    for part in (small, ~small):
        left = list(counted)
        if not left:
            break
        keys = [rows.select(F.lit(i).alias("number"), _same_values(s).alias("key")).where(part) for i, s in enumerate(left)]
        counts = (
            reduce(DataFrame.unionAll, keys)
            .groupBy("number", "key.first", "key.second")
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .groupBy("number")
            .agg(F.sum("n").alias("n"))
        )
        for row in counts.collect():
            counted[left[row["number"]]] += row["n"]
        counted = {s: n for s, n in counted.items() if n <= limit}
    return counted


def minimal_keys(rows: DataFrame, *, tolerance: float = 0.01) -> list[tuple[tuple[str, ...], int]]:
    """The smallest sets of columns in which at most that share of ``rows`` has company, with the number of such rows."""
    total, keys = rows.count(), []
    for size in range(1, len(rows.columns) + 1) if total else ():
        sets = [s for s in combinations(rows.columns, size) if not any(set(key) <= set(s) for key, _ in keys)]
        if not sets:
            break
        keys += shared_rows(rows, sets, tolerance * total).items()
    return keys


def discover_keys(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """One row per table and minimal key.

    Rows equal in every column count once; ``folder`` keeps them while the
    search reads them several times.  An empty table has no key.
    """
    found = []
    for name, rows in tables.items():
        # Few rows are repeated, so they are dealt by their values at once instead of being compared within each task first.
        write_table(rows.repartition(*rows.columns).distinct(), f"{folder}/{name}")
        different = rows.sparkSession.read.parquet(f"{folder}/{name}")
        total = different.count()
        found += [(name, ",".join(columns), total, shared) for columns, shared in minimal_keys(different)]
    return next(iter(tables.values())).sparkSession.createDataFrame(found, KEY_SCHEMA)


def folder_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the folder's three source tables."""
    return discover_keys(load_sources(spark, folder), run_folder(spark, "keys"))
