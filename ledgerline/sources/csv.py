"""Typed CSV scans of raw deliveries, their staging to Parquet, and the rejected-line quarantine.

Raw files carry a header line, comma-separated fields bound by position,
``yyyy-MM-dd`` dates and empty fields for missing values.  The typed read
follows Spark's permissive CSV rules: a short line is padded with nulls,
extra fields are ignored, a field that does not parse (an impossible date,
``abc``) becomes null on its own.  An amount counts only in the plain form of
``AMOUNT_PATTERN``, by which the quarantine judges as well, and is rounded
half-up to the declared scale.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerline.concurrency import run_concurrently
from ledgerline.errors import SourceNotFoundError
from ledgerline.schemas import SCHEMAS, SOURCE_TABLES
from ledgerline.sources.parquet import _is_missing_path, has_files
from ledgerline.sources.sinks import write_table

# Reader options for raw deliveries: header line skipped and not checked,
# strict ISO dates, bad fields nulled one by one, every file below the folder.
# In a quoted field a double quote is written twice; a backslash is a character like any other.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "dateFormat": "yyyy-MM-dd",
    "recursiveFileLookup": "true",
    "escape": '"',
}

# Splits a line on the commas that lie outside double quotes.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A plain decimal amount: optional minus, 1 to 16 integer digits, optional fraction.
AMOUNT_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def amounts_as_text(schema: StructType) -> StructType:
    """The schema to read files with: amounts stay text until :func:`typed_amounts` converts them."""
    return StructType([StructField(f.name, StringType() if isinstance(f.dataType, DecimalType) else f.dataType) for f in schema])


def typed_amounts(rows: DataFrame, schema: StructType) -> DataFrame:
    """Turn amounts read as text into the declared decimals; null where the text is no plain amount."""
    return rows.withColumns(
        {
            f.name: F.when(F.col(f.name).rlike(AMOUNT_PATTERN), F.col(f.name)).try_cast(f.dataType)
            for f in schema
            if isinstance(f.dataType, DecimalType)
        }
    )


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read the CSV files under ``path`` with the declared ``schema``.

    Raises ``SourceNotFoundError`` when ``path`` does not exist.
    """
    try:
        text = spark.read.options(**{**CSV_OPTIONS, **options}).schema(amounts_as_text(schema)).csv(path)
        return typed_amounts(text, schema)
    except AnalysisException as err:
        if _is_missing_path(err):
            raise SourceNotFoundError(f"no CSV input at {path}") from err
        raise


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The rows that :func:`read_csv` gives for the files' lines, each with its file_name and line_no.

    ``lines`` has one row per text line: file_name, line_no, line.  Line 1 of
    each file (the header) and empty lines give no row.
    """
    options = {key: CSV_OPTIONS[key] for key in ("mode", "dateFormat", "escape")}
    fields = F.from_csv("line", amounts_as_text(schema).toDDL(), options)
    considered = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return typed_amounts(considered.select("file_name", "line_no", fields.alias("row")).select("file_name", "line_no", "row.*"), schema)


def stage_csv(spark: SparkSession, csv_path: str, schema: StructType, destination: str, **options: str) -> DataFrame:
    """Convert the CSV files at ``csv_path`` to one Parquet table at ``destination``.

    The write replaces the destination; rows with nulls are kept.  Returns
    the staged table read back.  The conversion is a map-only job.
    """
    write_table(read_csv(spark, csv_path, schema, **options), destination)
    return spark.read.schema(schema).parquet(destination)


@dataclass
class StageReport:
    """Outcome of ``stage_all``: the staged tables and the sources skipped for lack of input."""

    staged: dict[str, DataFrame] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """table_name and row_count of each staged table, counted from the written files."""
        schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
        out = spark.createDataFrame([], schema)
        for name, df in self.staged.items():
            out = out.unionByName(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
        return out


def stage_all(
    spark: SparkSession,
    csv_paths: Mapping[str, str | None],
    destinations: Mapping[str, str | None],
    *,
    names: tuple[str, ...] = SOURCE_TABLES,
) -> StageReport:
    """Stage every source that has both a CSV location and a destination.

    A source whose CSV input is missing (no location, nothing there, or a
    folder without files) is skipped and reported, and its staged table stays
    as it was; any other read or write error propagates.  Each
    staged table replaces its destination, so a rerun after a failure
    leaves exactly what one clean run leaves.
    """
    report = StageReport()
    todo = []
    for name in names:
        src, dest = csv_paths.get(name), destinations.get(name)
        if not src or not dest:
            report.skipped.append(name)
        else:
            todo.append((name, src, dest))

    def stage_one(name: str, src: str, dest: str):
        return stage_csv(spark, src, SCHEMAS[name], dest) if has_files(spark, src) else None

    staged = run_concurrently([lambda n=n, s=s, d=d: stage_one(n, s, d) for n, s, d in todo])
    for (name, _, _), df in zip(todo, staged):
        if df is None:
            report.skipped.append(name)
        else:
            report.staged[name] = df
    report.skipped.sort(key=names.index)
    return report


def _unquote(c: Column) -> Column:
    """A field without its surrounding double quotes, as the CSV reader yields it."""
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def rejected_lines(
    lines: DataFrame,
    *,
    n_fields: int = 5,
    date_field: int = 3,
    amount_field: int = 4,
    date_name: str = "transaction_date",
    amount_name: str = "amount",
) -> DataFrame:
    """Raw CSV lines that are malformed or hold fields the typed read turns into null.

    ``lines`` has one row per text line: file_name, line_no, line.  Line 1
    of each file (the header) and empty lines are not considered.  Problems,
    in this order: 'short' (fewer than ``n_fields`` fields), 'extra' (more),
    'bad_<date_name>' (a non-empty date field that is not a valid
    ``yyyy-MM-dd`` calendar date) and 'bad_<amount_name>' (a non-empty
    amount that is not an optional minus, 1 to 16 digits and an optional
    fraction).  Runs as one projection and filter over the lines.
    """
    line = F.col("line")
    fields = F.when(line.contains('"'), F.split(line, FIELD_SPLIT, -1)).otherwise(F.split(line, ",", -1))
    n = F.size(fields)
    date_raw = _unquote(F.try_element_at(fields, F.lit(date_field)))
    amount_raw = _unquote(F.try_element_at(fields, F.lit(amount_field)))
    date_ok = date_raw.rlike(DATE_PATTERN) & F.try_to_date(date_raw, "yyyy-MM-dd").isNotNull()
    bad_date = (n >= date_field) & (date_raw != "") & ~date_ok
    bad_amount = (n >= amount_field) & (amount_raw != "") & ~amount_raw.rlike(AMOUNT_PATTERN)
    problems = F.array_compact(
        F.array(
            F.when(n < n_fields, F.lit("short")),
            F.when(n > n_fields, F.lit("extra")),
            F.when(bad_date, F.lit(f"bad_{date_name}")),
            F.when(bad_amount, F.lit(f"bad_{amount_name}")),
        )
    )
    considered = lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
    return (
        considered.select("file_name", "line_no", "line", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def quarantine_rejected_lines(spark: SparkSession, lines: DataFrame, destination: str, **rules) -> DataFrame:
    """Write ``rejected_lines(lines)`` to ``destination``, replacing it, and return it read back.

    Meant to sit beside the staged table, so every row the typed read
    nulled a field of can be traced to its file and line.
    """
    write_table(rejected_lines(lines, **rules), destination)
    return spark.read.parquet(destination)
