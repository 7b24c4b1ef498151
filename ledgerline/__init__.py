"""Spark-native batch and streaming analytics over retail-banking transactions.

The library cleans the transactions, accounts and customers tables, joins
them into one denormalised ledger and derives the published reports from it:
monthly deposits and withdrawals per account, monthly balances per account
type, the average transaction per customer, transactions classified by
amount, weekly counts per class and the largest transaction of each class.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst pushes filters into the scans, prunes columns
and plans the shuffles.  Only the sources, sinks and gates run actions.
"""

from ledgerline.errors import (
    FormatUnavailableError,
    LedgerError,
    MissingColumnsError,
    MissingDestinationError,
    SchemaMismatchError,
    SourceNotFoundError,
    TableCheckError,
)
from ledgerline.schemas import ACCOUNTS, CUSTOMERS, LEDGER_COLUMNS, SCHEMAS, TRANSACTIONS

__all__ = [
    "ACCOUNTS",
    "CUSTOMERS",
    "LEDGER_COLUMNS",
    "SCHEMAS",
    "TRANSACTIONS",
    "FormatUnavailableError",
    "LedgerError",
    "MissingColumnsError",
    "MissingDestinationError",
    "SchemaMismatchError",
    "SourceNotFoundError",
    "TableCheckError",
]
