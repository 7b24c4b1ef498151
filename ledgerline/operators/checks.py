"""Gates on tables and columns, and their status reports.

The gates raise; the status functions return one row per checked item so a
dashboard can show what a gate would say.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerline.errors import MissingColumnsError, TableCheckError


def table_status(df: DataFrame | None) -> str:
    """'missing' for no table, 'empty' for a table without rows, else 'ok'.

    A table of only null rows still has rows.  Stops at the first row.
    """
    if df is None:
        return "missing"
    return "empty" if df.isEmpty() else "ok"


def require_tables(tables: Mapping[str, DataFrame | None], names: Sequence[str]) -> None:
    """Raise naming the first of ``names`` that is missing or empty."""
    for name in names:
        status = table_status(tables.get(name))
        if status != "ok":
            raise TableCheckError(name, status)


def table_statuses(spark: SparkSession, tables: Mapping[str, DataFrame | None], names: Sequence[str]) -> DataFrame:
    """One row per name: table_name and status, evaluated lazily on the executors.

    Each present table contributes ``limit(1)`` of itself, so a check never
    reads more than a row per partition.
    """
    schema = StructType([StructField("table_name", StringType()), StructField("status", StringType())])
    parts = []
    for name in names:
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, "missing")], schema))
            continue
        probe = df.limit(1).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            probe.select(
                F.lit(name).alias("table_name"),
                F.when(F.col("n") == 0, F.lit("empty")).otherwise(F.lit("ok")).alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names that are not columns of ``df`` (case-sensitive)."""
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise one error listing every required column ``df`` lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing)


def column_presence(spark: SparkSession, df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column: column_name and whether ``df`` has it."""
    have = set(df.columns)
    schema = StructType([StructField("column_name", StringType()), StructField("present", BooleanType())])
    return spark.createDataFrame([(c, c in have) for c in required], schema)
