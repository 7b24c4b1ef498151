"""Column expressions used across the library.

Each helper returns a ``Column`` made only of Spark built-ins, so whole-stage
code generation covers it and no Python runs per row.
"""

from __future__ import annotations

import string
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount classes: above HIGH is 'high', LOW..HIGH inclusive is 'medium',
# everything else (negative and missing amounts too) is 'low'.
LOW_THRESHOLD = 500
HIGH_THRESHOLD = 1000

ZERO_MONEY = Decimal("0.00")

# Full-width Latin capitals and small letters (U+FF21.. and U+FF41.., 26 each) and the
# ASCII letters they stand for.
FULL_WIDTH_LETTERS = "".join(chr(0xFF21 + i) for i in range(26)) + "".join(chr(0xFF41 + i) for i in range(26))
ASCII_LETTERS = string.ascii_uppercase + string.ascii_lowercase


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(columns: list[str], float_columns: tuple[str, ...] = ()) -> Column:
    """True when none of ``columns`` is null (and no float column is NaN).

    Written as explicit ``IS NOT NULL`` terms so the Parquet scan receives
    them as pushed filters.
    """
    terms = [F.col(c).isNotNull() for c in columns]
    terms += [~F.isnan(F.col(c)) for c in float_columns]
    if not terms:
        return F.lit(True)
    return reduce(lambda a, b: a & b, terms)


def null_column_names(columns: list[str]) -> Column:
    """Array of the names of the null columns of a row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def month_key(date_col: str | Column = "transaction_date") -> Column:
    """Calendar month of a date or timestamp as text, e.g. ``2024-01``.

    Dates are formatted through the session time zone in both directions,
    so the key is the stored calendar date's month whatever the zone.
    """
    return F.date_format(_col(date_col), "yyyy-MM")


def iso_week(date_col: str | Column = "transaction_date") -> Column:
    """ISO 8601 week number, 1 to 53 (weeks start on Monday)."""
    return F.weekofyear(_col(date_col))


def iso_week_year(date_col: str | Column = "transaction_date") -> Column:
    """ISO 8601 week-numbering year of the date's week."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date_col)).cast("int")


def amount_class(
    amount: str | Column = "amount", low: int | Decimal = LOW_THRESHOLD, high: int | Decimal = HIGH_THRESHOLD
) -> Column:
    """'high' above ``high``, 'medium' from ``low`` to ``high`` inclusive, else 'low'.

    A null amount fails both tests and is 'low'.
    """
    a = _col(amount)
    return F.when(a > F.lit(high), "high").when(a >= F.lit(low), "medium").otherwise("low")


def normalised_type(type_col: str = "transaction_type") -> Column:
    """A transaction type with full-width letters folded to ASCII, spaces trimmed, lower-cased."""
    return F.lower(F.trim(F.translate(F.col(type_col), FULL_WIDTH_LETTERS, ASCII_LETTERS)))


def sum_of_type(kind: str, type_col: str = "transaction_type", amount: str = "amount", *, normalise: bool = False) -> Column:
    """Exact sum of ``amount`` over rows whose lower-cased type equals ``kind``.

    Other rows add ``0.00``, so a group without such rows sums to ``0.00``
    rather than null.  With ``normalise`` the type is also trimmed and its
    full-width letters folded before comparing.
    """
    kind_of = normalised_type(type_col) if normalise else F.lower(F.col(type_col))
    return F.sum(F.when(kind_of == kind, F.col(amount)).otherwise(F.lit(ZERO_MONEY)))
