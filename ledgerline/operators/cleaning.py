"""Row cleaning and derived columns: completeness, dates, month, week, class."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from ledgerline.functions.columns import (
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    all_present,
    amount_class,
    iso_week,
    iso_week_year,
    month_key,
    null_column_names,
)
from ledgerline.schemas import date_columns


def _float_columns(df: DataFrame) -> tuple[str, ...]:
    return tuple(f.name for f in df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType)))


def complete_rows(df: DataFrame) -> DataFrame:
    """Keep the rows in which no column is null (or NaN, for float columns).

    Blank strings, zero and negative numbers are values, not gaps.  The
    null tests are pushed into the Parquet scan.
    """
    return df.where(all_present(df.columns, _float_columns(df)))


def incomplete_rows(df: DataFrame, name: str = "null_columns") -> DataFrame:
    """The rows ``complete_rows`` drops, each with the names of its null columns.

    Together with ``complete_rows`` this partitions the input: every row is
    in exactly one of the two.
    """
    floats = _float_columns(df)
    missing = null_column_names(df.columns)
    if floats:
        nan_names = F.array_compact(F.array(*[F.when(F.isnan(F.col(c)), F.lit(c)) for c in floats]))
        missing = F.array_union(missing, nan_names)
    return df.where(~all_present(df.columns, floats)).withColumn(name, missing)


def _to_timestamp(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, StringType):
        return F.try_to_timestamp(F.col(name), F.lit("yyyy-MM-dd"))
    return F.col(name).cast("timestamp")


def dates_to_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Turn each column the schema declares as a date into a timestamp.

    The value is midnight of the date in the session time zone.  Declared
    date columns the table lacks are ignored; nulls stay null.  A column
    that arrives as text is parsed as ``yyyy-MM-dd``, and text that is not a
    valid date becomes null instead of failing the job.
    """
    present = [c for c in date_columns(schema) if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: _to_timestamp(df, c) for c in present})


def with_month(df: DataFrame, date_col: str = "transaction_date", name: str = "year_month") -> DataFrame:
    """Add the calendar month of ``date_col`` as text ``yyyy-MM``."""
    return df.withColumn(name, month_key(date_col))


def with_week(df: DataFrame, date_col: str = "transaction_date", name: str = "week_number") -> DataFrame:
    """Add the ISO 8601 week number of ``date_col`` (the year is not part of it)."""
    return df.withColumn(name, iso_week(date_col))


def with_iso_year(df: DataFrame, date_col: str = "transaction_date", name: str = "iso_year") -> DataFrame:
    """Add the ISO 8601 week-numbering year of ``date_col``."""
    return df.withColumn(name, iso_week_year(date_col))


def classify(
    df: DataFrame,
    amount: str = "amount",
    low: int | Decimal = LOW_THRESHOLD,
    high: int | Decimal = HIGH_THRESHOLD,
    name: str = "classification",
) -> DataFrame:
    """Add the amount class: 'high' above ``high``, 'medium' from ``low`` to ``high``, else 'low'."""
    return df.withColumn(name, amount_class(amount, low, high))
