"""Month-end balances, unusual amounts, latest versions and restatements on hand-built rows (made up for the tests)."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal as D

from ledgerline.plans.account_history import month_end_balances, unusual_transactions
from tests.fixtures import tables

OWNER = [("eve", "Eve Lund", date(2020, 1, 1))]


def test_balances_are_worked_back_from_the_current_one(spark):
    txns = [
        ("1", "a", date(2024, 1, 31), D("100.00"), "Deposit"),
        ("1", "a", date(2024, 1, 31), D("100.00"), "Deposit"),  # the whole row again: counts once
        ("2", "a", date(2024, 3, 1), D("30.00"), "withdrawal"),
        ("3", "a", date(2024, 3, 2), D("5.00"), "fee"),
        ("4", "a", None, D("9.00"), "deposit"),
    ]
    t = tables(spark, txns, [("a", "eve", "checking", D("70.00")), ("b", "eve", "savings", D("8.00"))])
    got = {(r.account_id, r.year_month): (r.net_flow, r.closing_balance) for r in month_end_balances(t["transactions"], t["accounts"]).collect()}
    assert got == {
        ("a", "2024-01"): (D("100.00"), D("100.00")),
        ("a", "2024-02"): (D("0.00"), D("100.00")),
        ("a", "2024-03"): (D("-30.00"), D("70.00")),
        **{("b", f"2024-0{m}"): (D("0.00"), D("8.00")) for m in (1, 2, 3)},
    }


def test_rows_of_accounts_and_months_are_not_sorted(spark, capsys):
    t = tables(spark)
    month_end_balances(t["transactions"], t["accounts"]).explain()
    plan = capsys.readouterr().out
    assert "Generate explode" in plan and "Window" not in plan


def test_no_transactions_give_no_months(spark):
    t = tables(spark, [], [("a", "eve", "checking", D("70.00"))])
    assert month_end_balances(t["transactions"], t["accounts"]).collect() == []


def test_unusual_amounts_need_a_history_of_earlier_days(spark):
    start = date(2024, 1, 1)
    usual = [(f"u{i}", "a", start + timedelta(days=i), D("10.00"), "fee") for i in range(5)]
    txns = [
        *usual,
        ("same-day", "a", start + timedelta(days=4), D("900.00"), "deposit"),  # four earlier rows only
        ("edge", "a", start + timedelta(days=90), D("2000.00"), "deposit"),  # all six rows: mean 158.333333
        ("late", "a", start + timedelta(days=91), D("9000.00"), "deposit"),  # the first day has left the window
    ]
    t = tables(spark, txns, [("a", "eve", "checking", D("0.00"))], OWNER)
    got = {r.transaction_id: (r.history_rows, r.history_mean) for r in unusual_transactions(t).collect()}
    assert got == {"edge": (6, D("158.333333")), "late": (6, D("490.000000"))}


def test_exactly_ten_times_the_mean_is_usual(spark):
    rows = [(f"u{i}", "a", date(2024, 1, 1), D("10.00"), "fee") for i in range(5)]
    rows += [("at", "a", date(2024, 1, 2), D("100.00"), "fee"), ("above", "a", date(2024, 1, 2), D("100.01"), "fee")]
    t = tables(spark, rows, [("a", "eve", "checking", D("0.00"))], OWNER)
    assert [r.transaction_id for r in unusual_transactions(t).collect()] == ["above"]
