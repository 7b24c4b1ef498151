"""Where the staged tables of a data folder live.

A data folder holds one Parquet table per source under a fixed name.  The
layout is a parameter everywhere it is used, so other folders can map the
logical names to their own files.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import SCHEMAS
from ledgerline.sources.parquet import read_table

# Logical table -> Parquet table name inside a data folder.
DEFAULT_LAYOUT = {
    "transactions": "txns.parquet",
    "accounts": "accounts.parquet",
    "customers": "customers.parquet",
    "account_versions": "account_versions.parquet",
    "transaction_lines": "txn_lines.parquet",
    "account_lines": "account_lines.parquet",
    "customer_lines": "customer_lines.parquet",
}


def table_path(folder: str, name: str, layout: Mapping[str, str] = DEFAULT_LAYOUT) -> str:
    """Location of logical table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{layout[name]}"


def source_paths(folder: str, layout: Mapping[str, str] = DEFAULT_LAYOUT) -> dict[str, str]:
    """Locations of the three staged source tables inside ``folder``."""
    return {name: table_path(folder, name, layout) for name in SCHEMAS}


def load(spark: SparkSession, folder: str, name: str, layout: Mapping[str, str] = DEFAULT_LAYOUT) -> DataFrame:
    """Read a staged source table of ``folder`` with its declared schema."""
    return read_table(spark, table_path(folder, name, layout), SCHEMAS[name])


def load_sources(spark: SparkSession, folder: str, layout: Mapping[str, str] = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """The three staged source tables of ``folder``, keyed by logical name."""
    return {name: load(spark, folder, name, layout) for name in SCHEMAS}


def load_lines(spark: SparkSession, folder: str, name: str, layout: Mapping[str, str] = DEFAULT_LAYOUT) -> DataFrame:
    """A raw delivery as one row per text line: file_name, line_no, line."""
    return spark.read.parquet(table_path(folder, name, layout)).select("file_name", "line_no", "line")
