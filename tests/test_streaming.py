"""Streaming results equal the batch results, across batches, restarts and late rows."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from ledgerline.operators import classify, customer_averages, monthly_flows
from ledgerline.operators.ranking import top_per_group
from ledgerline.plans import build_ledger
from ledgerline.schemas import TRANSACTIONS
from ledgerline.streaming.ledger_stream import session_settings
from ledgerline.streaming import (
    append_to_table,
    ledger_stream,
    monthly_flows_finalised,
    read_latest,
    read_transactions,
    upsert_changes,
)
from tests.fixtures import tables

# Made-up deliveries: the last one repeats a row and reaches back a year.
DELIVERIES = [
    [("s1", "sav-lena", date(2023, 12, 30), D("810.00"), "deposit")],
    [("s2", "chk-anna", date(2024, 1, 2), D("64.20"), "withdrawal"), ("s3", "chk-anna", date(2024, 1, 2), D("1800.00"), "deposit")],
    [("s4", "chk-omar", date(2022, 12, 31), D("12.00"), "fee")] + 2 * [("s5", "sav-anna", date(2023, 12, 1), D("500.00"), "deposit")],
]


def _land(spark, landing, indexes):
    for i in indexes:
        spark.createDataFrame(DELIVERIES[i], TRANSACTIONS).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{i:03d}")


def _batch(spark, reports):
    t = tables(spark)
    t["transactions"] = spark.createDataFrame([r for d in DELIVERIES for r in d], TRANSACTIONS)
    return reports(build_ledger(t))


def _counter(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_stream_ledger_restarts_without_loss_or_doubles(spark, scratch):
    t = tables(spark)
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))

    def run_once():
        stream = read_transactions(spark, f"{landing}/*", max_files_per_trigger=1)
        rows = ledger_stream(stream, t["accounts"], t["customers"], owners_path=os.path.join(scratch, "owners"))
        append_to_table(rows, sink, ckpt).awaitTermination()

    _land(spark, landing, [0, 1])
    run_once()
    _land(spark, landing, [2])
    run_once()
    run_once()
    cols = ["transaction_id", "account_id", "amount", "year_month", "customer_name"]
    assert _counter(spark.read.parquet(sink), cols) == _counter(_batch(spark, lambda x: x), cols)


def test_stream_aggregates_equal_batch_reports(spark, scratch):
    t = tables(spark)
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [0, 1, 2])
    cases = [
        ("flows", monthly_flows, ["account_id", "year_month"]),
        ("avg", customer_averages, ["customer_id"]),
        ("largest", lambda x: top_per_group(classify(x), "classification"), ["classification"]),
    ]
    for name, report, keys in cases:
        stream = ledger_stream(read_transactions(spark, f"{landing}/*", max_files_per_trigger=1), t["accounts"], t["customers"])
        changes, ckpt = os.path.join(scratch, name), os.path.join(scratch, f"{name}-ckpt")
        upsert_changes(report(stream), changes, ckpt).awaitTermination()
        got = read_latest(spark, changes, keys)
        want = _batch(spark, report)
        assert _counter(got, want.columns) == _counter(want, want.columns), name


@pytest.mark.parametrize("last_day", [date(2023, 2, 28), date(2023, 4, 30), date(2023, 5, 31)])
def test_a_month_stays_open_for_the_allowed_lateness(spark, scratch, last_day):
    t = tables(spark)
    landing, sink, ckpt = (os.path.join(scratch, x) for x in ("landing", "sink", "ckpt"))
    after = last_day + timedelta(days=1)
    deliveries = [
        [("m1", "chk-anna", last_day, D("1.00"), "deposit"), ("m2", "chk-omar", after + timedelta(days=9), D("7.00"), "deposit")],
        [("m3", "chk-anna", last_day.replace(day=1), D("20.00"), "deposit")],  # late, but allowed
        [("m4", "chk-omar", after + timedelta(days=10), D("7.00"), "deposit")],  # closes the month
        [("m5", "chk-anna", last_day, D("300.00"), "deposit")],  # too late
    ]
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, TRANSACTIONS).coalesce(1).write.parquet(f"{landing}/{number:03d}")
        stream = ledger_stream(read_transactions(spark, f"{landing}/*"), t["accounts"], t["customers"])
        append_to_table(monthly_flows_finalised(stream, "10 days"), sink, ckpt).awaitTermination()
    got = _counter(spark.read.parquet(sink), ["account_id", "year_month", "total_deposit", "total_withdrawal"])
    assert got == Counter([("chk-anna", f"{last_day:%Y-%m}", D("21.00"), D("0.00"))])


def test_changelog_snapshot_then_newer_epochs_equal_the_full_read(spark, scratch):
    from ledgerline.streaming import snapshot_latest

    t = tables(spark)
    landing, changes, ckpt = (os.path.join(scratch, x) for x in ("landing", "changes", "ckpt"))

    def run_once():
        stream = ledger_stream(read_transactions(spark, f"{landing}/*", max_files_per_trigger=1), t["accounts"], t["customers"])
        upsert_changes(monthly_flows(stream), changes, ckpt).awaitTermination()

    _land(spark, landing, [0, 1])
    run_once()
    snapshot = os.path.join(scratch, "snapshot")
    snapshot_latest(spark, changes, ["account_id", "year_month"], snapshot)
    _land(spark, landing, [2])
    run_once()
    keys = ["account_id", "year_month"]
    full = read_latest(spark, changes, keys)
    cols = full.columns
    assert _counter(read_latest(spark, changes, keys, snapshot=snapshot), cols) == _counter(full, cols)
    assert _counter(full, cols) == _counter(_batch(spark, monthly_flows), cols)


def test_settings_return_after_a_block_that_fails(spark):
    name, unset = "spark.sql.shuffle.partitions", "spark.ledgerline.unset"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), session_settings(spark, {name: "3", unset: "x"}):
        assert (spark.conf.get(name), spark.conf.get(unset)) == ("3", "x")
        raise ValueError
    assert (spark.conf.get(name), spark.conf.get(unset, None)) == (before, None)
