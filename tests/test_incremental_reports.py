"""Reports kept up to date delivery by delivery equal those over all rows delivered so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import incremental_reports
from ledgerline.plans.incremental_reports import add_delivery, read_reports
from ledgerline.plans.ledger import build_ledger
from ledgerline.plans.reports import analysis_reports, enrichment_reports
from tests.conftest import as_multiset
from tests.fixtures import ACCTS, CUSTS, TXNS, tables

# Transactions first, then owners, then a second row for a known account and customer.
DELIVERIES = [
    (TXNS[:4], [], CUSTS[:1]),
    ([], ACCTS, []),
    (TXNS[4:] + TXNS[:1], ACCTS[:1], CUSTS[:2]),
    ([], [], CUSTS[2:]),
]


def assert_current(spark, reports, so_far):
    ledger = build_ledger(tables(spark, *so_far), check=False)
    expected = {**analysis_reports(ledger), **enrichment_reports(ledger, check=False)}
    assert set(reports) == set(expected)
    for name, rows in expected.items():
        assert reports[name].columns == rows.columns, name
        assert as_multiset(reports[name].collect()) == as_multiset(rows.collect()), name


def test_reports_follow_every_delivery(spark, scratch):
    so_far = ([], [], [])
    for i, rows in enumerate(DELIVERIES):
        so_far = tuple(old + new for old, new in zip(so_far, rows))
        reports = add_delivery(spark, f"{scratch}/store", f"day {i}", tables(spark, *rows))
        assert_current(spark, reports, so_far)
    repeated = add_delivery(spark, f"{scratch}/store", "day 2", tables(spark, *DELIVERIES[2]))
    assert_current(spark, repeated, so_far)


def test_a_stopped_delivery_counts_once_when_repeated(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    add_delivery(spark, store, "first", tables(spark, TXNS[:3]))
    write = incremental_reports.write_table

    def failing(rows, path, **options):
        if path.endswith("avg_transaction_per_customer"):
            raise OSError("the disk went away")
        write(rows, path, **options)

    later = {"transactions": tables(spark, TXNS[3:])["transactions"]}
    monkeypatch.setattr(incremental_reports, "write_table", failing)
    with pytest.raises(OSError):
        add_delivery(spark, store, "second", later)
    assert_current(spark, read_reports(spark, store), (TXNS[:3], ACCTS, CUSTS))
    monkeypatch.setattr(incremental_reports, "write_table", write)
    assert_current(spark, add_delivery(spark, store, "second", later), (TXNS, ACCTS, CUSTS))


def test_one_new_account_reads_one_bucket_of_the_transactions(spark, scratch, monkeypatch):
    accounts = [(f"acc_{i}", CUSTS[0][0], "checking", ACCTS[0][3]) for i in range(200)]
    txns = [(str(i), f"acc_{i}", TXNS[0][2], TXNS[0][3], "deposit") for i in range(200)]
    store = f"{scratch}/store"
    add_delivery(spark, store, "all but one", tables(spark, txns, accounts[1:], CUSTS[:1]))
    read, delivered = [], incremental_reports._delivered

    def recorded(spark, store, name, last, schema, matching):
        rows = delivered(spark, store, name, last, schema, matching)
        if name == "transactions":
            read.extend(r[0] for r in rows.select(F.input_file_name()).distinct().collect())
        return rows

    monkeypatch.setattr(incremental_reports, "_delivered", recorded)
    reports = add_delivery(spark, store, "the last", tables(spark, [], accounts[:1], []))
    assert len({path.split("bucket=")[1].split("/")[0] for path in read}) == 1
    assert_current(spark, reports, (txns, accounts[1:] + accounts[:1], CUSTS[:1]))
