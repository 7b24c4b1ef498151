"""Quality reports, incremental upkeep and approximate reports against brute force."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date
from decimal import Decimal as D

from ledgerline.operators import (
    accounts_without_customer,
    approx_amount_quantiles,
    approx_distinct_accounts,
    classify,
    complete_rows,
    duplicate_account_keys,
    duplicate_transactions,
    incomplete_rows,
    monthly_flows,
    orphan_transactions,
    row_loss_by_stage,
    unrecognised_types,
)
from ledgerline.plans import build_ledger
from ledgerline.plans.incremental import merge_monthly_flows, read_monthly_flows, write_monthly_flows
from ledgerline.plans.ledger import join_ledger
from ledgerline.plans.tables import load_sources
from ledgerline.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tests.conftest import folder

# Made-up rows with repeats, conflicting versions, nulls and odd keys.
TXNS = [
    ("1", "a1", date(2024, 1, 1), D("10.00"), "deposit"),
    ("1", "a1", date(2024, 1, 1), D("10.00"), "deposit"),
    ("2", "a1", date(2024, 1, 2), D("20.00"), "deposit"),
    ("2", "a1", date(2024, 1, 2), D("25.00"), "deposit"),
    ("3", "A1", date(2024, 1, 3), D("5.00"), "fee"),
    ("4", "a1 ", date(2024, 1, 4), D("5.00"), " deposit"),
    ("5", None, date(2024, 1, 5), None, "withdrawal"),
    (None, "a2", date(2024, 2, 1), D("7.00"), "Withdrawal"),
    (None, "a2", date(2024, 2, 1), D("7.00"), "Withdrawal"),
    ("6", "a2", date(2024, 2, 2), D("-3.00"), "fee"),
    ("7", "a3", date(2024, 2, 3), D("1.00"), "deposit"),
]
ACCTS = [
    ("a1", "c1", "checking", D("100.00")),
    ("a1", "c1", "checking", D("100.00")),
    ("a2", "c2", "savings", D("50.00")),
    ("a2", "c2", "savings", D("60.00")),
    ("a3", "c3", "checking", None),
    ("a4", "c9", "checking", D("1.00")),
]
CUSTS = [("c1", "Made Up", date(2020, 1, 1)), ("c2", " ", date(2020, 1, 1)), ("c3", "X", None)]


def _frames(spark):
    return (
        spark.createDataFrame(TXNS, TRANSACTIONS),
        spark.createDataFrame(ACCTS, ACCOUNTS),
        spark.createDataFrame(CUSTS, CUSTOMERS),
    )


def _complete(rows):
    return [r for r in rows if all(v is not None for v in r)]


def test_complete_and_quarantine_partition_the_rows(spark):
    t, _, _ = _frames(spark)
    kept = Counter(tuple(r) for r in complete_rows(t).collect())
    dropped = incomplete_rows(t).collect()
    assert kept == Counter(_complete(TXNS))
    assert sum(kept.values()) + len(dropped) == len(TXNS)
    assert sorted(tuple(r["null_columns"]) for r in dropped) == [
        ("account_id", "amount"),
        ("transaction_id",),
        ("transaction_id",),
    ]


def test_orphans_and_accounts_without_customer(spark):
    t, a, c = _frames(spark)
    account_ids = {r[0] for r in _complete(ACCTS)}
    expected = Counter(r for r in _complete(TXNS) if r[1] not in account_ids)
    assert Counter(tuple(r) for r in orphan_transactions(t, a).collect()) == expected
    customer_ids = {r[0] for r in _complete(CUSTS)}
    expected = Counter(r for r in _complete(ACCTS) if r[1] not in customer_ids)
    assert Counter(tuple(r) for r in accounts_without_customer(a, c).collect()) == expected


def test_repeated_keys_tell_copies_from_conflicts(spark):
    t, a, _ = _frames(spark)
    got = {r["transaction_id"]: (r["row_count"], r["distinct_rows"]) for r in duplicate_transactions(t).collect()}
    assert got == {"1": (2, 1), "2": (2, 2)}
    got = {r["account_id"]: (r["row_count"], r["distinct_rows"]) for r in duplicate_account_keys(a).collect()}
    assert got == {"a1": (2, 1), "a2": (2, 2)}


def test_row_loss_matches_counting_the_joins(spark):
    t, a, c = _frames(spark)
    got = {r["stage"]: r["row_count"] for r in row_loss_by_stage(t, a, c).collect()}
    ct, ca, cc = _complete(TXNS), _complete(ACCTS), _complete(CUSTS)
    pairs = [(x, y) for x in ct for y in ca if x[1] == y[0]]
    ledger = [(p, z) for p in pairs for z in cc if p[1][1] == z[0]]
    assert got == {"raw": len(TXNS), "complete": len(ct), "with_account": len(pairs), "ledger": len(ledger)}
    assert build_ledger({"transactions": t, "accounts": a, "customers": c}).count() == len(ledger)


def test_unrecognised_types_are_counted_exactly(spark):
    t, a, c = _frames(spark)
    ledger = build_ledger({"transactions": t, "accounts": a, "customers": c})
    got = {r["transaction_type"]: r["row_count"] for r in unrecognised_types(ledger).collect()}
    assert got == {"fee": 2}


def test_incremental_merge_equals_full_recompute(spark, scratch):
    tables = load_sources(spark, folder("sf0.01"))
    t = tables["transactions"]
    earlier = t.where("pmod(xxhash64(transaction_id, amount), 4) <> 0")
    later = t.where("NOT (pmod(xxhash64(transaction_id, amount), 4) <> 0)")
    report = os.path.join(scratch, "flows")
    write_monthly_flows(monthly_flows(join_ledger(earlier, tables["accounts"], tables["customers"])), report)
    merged = merge_monthly_flows(
        spark, report, join_ledger(later, tables["accounts"], tables["customers"]), os.path.join(scratch, "work")
    )
    full = monthly_flows(join_ledger(t, tables["accounts"], tables["customers"]))
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in full.collect())
    assert read_monthly_flows(spark, report).count() == full.count()


def test_approximate_reports_stay_within_their_bounds(spark):
    tables = load_sources(spark, folder("sf0.01"))
    ledger = join_ledger(tables["transactions"], tables["accounts"], tables["customers"])
    exact = {r[0]: r[1] for r in ledger.selectExpr("year_month", "account_id").distinct().groupBy("year_month").count().collect()}
    approx = {r["year_month"]: r["approx_accounts"] for r in approx_distinct_accounts(ledger).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.1 * exact[m] for m in exact)

    classified = classify(ledger)
    amounts = {}
    for r in classified.select("classification", "amount").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in approx_amount_quantiles(classified).collect():
        values = sorted(amounts[r["classification"]])
        n = len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = values[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= got <= hi


def test_nan_counts_as_missing_in_float_columns(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", None)], "k string, x double")
    assert sorted(r["k"] for r in complete_rows(df).collect()) == ["a"]
    assert sorted((r["k"], list(r["null_columns"])) for r in incomplete_rows(df).collect()) == [("b", ["x"]), ("c", ["x"])]
