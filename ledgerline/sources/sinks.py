"""Table sinks: full overwrites in Parquet or in a transactional table format.

Spark's file committer only moves task output into the destination when the
whole job commits, so a write that stops part way leaves no readable rows,
and rerunning an overwrite gives exactly what one clean run gives.

The transactional format (Delta tables) needs its connector on the
classpath.  When it is requested but not installed the sink fails before
anything is written; it never falls back to Parquet on its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.errors import FormatUnavailableError, MissingDestinationError

# Ids and names, most of a ledger row, take about a third less than in Spark's default compression.
COMPACT = {"compression": "zstd"}


def ensure_format(spark: SparkSession, fmt: str) -> None:
    """Raise ``FormatUnavailableError`` unless Spark can resolve the table format ``fmt``.

    Resolving a reader for the format touches no data.
    """
    if fmt == "parquet":
        return
    try:
        spark.read.format(fmt).load("/__ledgerline_format_probe__")
    except AnalysisException as err:
        text = str(err)
        if "DATA_SOURCE_NOT_FOUND" in text or "Failed to find the data source" in text:
            raise FormatUnavailableError(f"table format {fmt!r} is not installed in this Spark session") from err
    except Exception as err:
        text = str(err)
        if "DATA_SOURCE_NOT_FOUND" in text or "ClassNotFoundException" in text:
            raise FormatUnavailableError(f"table format {fmt!r} is not installed in this Spark session") from err


def write_table(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Replace the content at ``path`` with ``df``, all partitions included unless ``options`` say otherwise.

    Parquet is written in the ``COMPACT`` form; ``options`` can change that too.
    """
    defaults = {"partitionOverwriteMode": "static"} | (COMPACT if fmt == "parquet" else {})
    writer = df.write.format(fmt).mode("overwrite").options(**defaults | dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table back from where a sink wrote it."""
    return spark.read.format(fmt).load(path)


@dataclass(frozen=True)
class WriteOutcome:
    """What a sink did with one table: 'written' or 'skipped' (empty)."""

    name: str
    path: str
    status: str


def check_destinations(names: Sequence[str], destinations: Mapping[str, str | None]) -> None:
    """Raise before any write when a table has no destination."""
    for name in names:
        if not destinations.get(name):
            raise MissingDestinationError(f'table "{name}" has no destination')


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    destinations: Mapping[str, str | None],
    *,
    fmt: str = "parquet",
    nonempty: Sequence[str] = (),
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> list[WriteOutcome]:
    """Write each table to its destination, replacing what was there.

    Every destination and the format are checked before the first write.
    An empty (or absent) table is skipped: its destination stays as it
    was and is not created.  Tables named in ``nonempty`` are known to have
    rows and skip the emptiness probe.  ``partition_by`` names partition
    columns per table.
    """
    names = list(tables)
    check_destinations(names, destinations)
    ensure_format(spark, fmt)
    outcomes = []
    for name in names:
        df, path = tables[name], str(destinations[name])
        if df is None or (name not in nonempty and df.isEmpty()):
            outcomes.append(WriteOutcome(name, path, "skipped"))
            continue
        write_table(df, path, fmt=fmt, partition_by=(partition_by or {}).get(name, ()))
        outcomes.append(WriteOutcome(name, path, "written"))
    return outcomes


def outcome_report(spark: SparkSession, outcomes: Sequence[WriteOutcome], fmt: str = "parquet") -> DataFrame:
    """report, status and row_count per outcome; written tables are counted by reading them back."""
    schema = StructType(
        [StructField("report", StringType()), StructField("status", StringType()), StructField("row_count", LongType())]
    )
    out = spark.createDataFrame([(o.name, o.status, 0) for o in outcomes if o.status != "written"], schema)
    for o in outcomes:
        if o.status == "written":
            back = read_written(spark, o.path, fmt).agg(F.count(F.lit(1)).alias("row_count"))
            out = out.unionByName(back.select(F.lit(o.name).alias("report"), F.lit(o.status).alias("status"), "row_count"))
    return out
