"""Column expressions shared by the operators (all built-in Spark functions)."""

from ledgerline.functions.columns import (
    all_present,
    amount_class,
    iso_week,
    iso_week_year,
    month_key,
    normalised_type,
    null_column_names,
    sum_of_type,
)

__all__ = [
    "all_present",
    "amount_class",
    "iso_week",
    "iso_week_year",
    "month_key",
    "normalised_type",
    "null_column_names",
    "sum_of_type",
]
