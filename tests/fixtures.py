"""Small hand-built tables for the unit tests (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from ledgerline.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS

TXNS = [
    ("7001", "chk-anna", date(2023, 5, 4), D("1200.00"), "deposit"),
    ("7002", "chk-anna", date(2023, 5, 31), D("75.50"), "Withdrawal"),
    ("7003", "sav-anna", date(2023, 5, 4), D("640.00"), "deposit"),
    ("7004", "chk-omar", date(2023, 6, 18), D("999.99"), "withdrawal"),
    ("7005", "chk-omar", date(2023, 6, 19), D("20.01"), "fee"),
    ("7006", "sav-lena", date(2023, 11, 2), D("2500.00"), "deposit"),
]
ACCTS = [
    ("chk-anna", "anna", "checking", D("310.00")),
    ("sav-anna", "anna", "savings", D("5000.00")),
    ("chk-omar", "omar", "checking", D("-42.10")),
    ("sav-lena", "lena", "savings", D("0.00")),
]
CUSTS = [
    ("anna", "Anna Berg", date(2021, 3, 1)),
    ("omar", "Omar Haddad", date(2022, 8, 15)),
    ("lena", "Lena Ortiz", date(2023, 10, 30)),
]


def tables(spark, txns=TXNS, accts=ACCTS, custs=CUSTS):
    return {
        "transactions": spark.createDataFrame(txns, TRANSACTIONS),
        "accounts": spark.createDataFrame(accts, ACCOUNTS),
        "customers": spark.createDataFrame(custs, CUSTOMERS),
    }
