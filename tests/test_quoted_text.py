"""Quoted text in raw CSV files reads the same in files, lines and streams."""

from __future__ import annotations

import os
from datetime import date

from ledgerline.schemas import CUSTOMERS, TRANSACTIONS
from ledgerline.sources.csv import parse_lines, read_csv
from ledgerline.streaming import append_to_table
from ledgerline.streaming.ledger_stream import read_transaction_csv

# Made up for the tests: doubled quotes, a backslash before the closing quote, and a comma inside quotes.
CUSTOMER_LINES = ["customer_id,customer_name,join_date", r'1,"Ann \",2020-01-01', '2,"Al ""X"" B",2020-01-02', r'3,a\b,2020-01-03', '4,"Lund, Eve",2020-01-04']
CUSTOMER_ROWS = [
    ("1", "Ann \\", date(2020, 1, 1)),
    ("2", 'Al "X" B', date(2020, 1, 2)),
    ("3", "a\\b", date(2020, 1, 3)),
    ("4", "Lund, Eve", date(2020, 1, 4)),
]


def _file(folder: str, lines: list[str]) -> str:
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    return folder


def test_files_and_lines_read_alike(spark, scratch):
    from_file = read_csv(spark, _file(f"{scratch}/customers", CUSTOMER_LINES), CUSTOMERS)
    assert sorted(map(tuple, from_file.collect())) == CUSTOMER_ROWS
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(CUSTOMER_LINES, 1)], "file_name string, line_no int, line string")
    assert sorted(tuple(r)[2:] for r in parse_lines(lines, CUSTOMERS).collect()) == CUSTOMER_ROWS


def test_streamed_files_read_alike(spark, scratch):
    lines = [",".join(TRANSACTIONS.names), r'1,"a\",2024-01-01,5.00,"a ""fee"""']
    stream = read_transaction_csv(spark, _file(f"{scratch}/landing", lines))
    append_to_table(stream, f"{scratch}/sink", f"{scratch}/checkpoint").awaitTermination()
    (row,) = spark.read.parquet(f"{scratch}/sink").collect()
    assert (row.account_id, row.transaction_date, row.transaction_type) == ("a\\", date(2024, 1, 1), 'a "fee"')
