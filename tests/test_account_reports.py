"""Account history, transfers, repairs, activity and keys on hand-built rows (made up for the tests)."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerline.plans import activity, historical_ledger, internal_transfers, key_discovery, orphan_repair
from ledgerline.plans.ledger import build_ledger
from ledgerline.schemas import ACCOUNT_VERSIONS
from tests.conftest import as_multiset, assert_same_rows, duck_rows
from tests.fixtures import tables

DAY = date(2024, 3, 1)
EVE = [("eve", "Eve Lund", date(2020, 1, 1))]


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (historical_ledger.folder_historical_ledger, historical_ledger.HISTORICAL_LEDGER_SQL),
        (orphan_repair.folder_orphan_repairs, orphan_repair.ORPHAN_ACCOUNT_REPAIR_SQL),
        (activity.folder_activity_bursts, activity.ACTIVITY_BURSTS_SQL),
        (activity.folder_customer_medians, activity.MEDIAN_PER_CUSTOMER_AND_CLASS_SQL),
    ],
)
def test_matches_statement(spark, request, data, query, sql):
    folder = request.getfixturevalue(data)
    assert_same_rows(query(spark, folder), duck_rows(folder, sql))


def test_estimates_of_active_accounts_are_near(spark, sf001):
    exact = {(a, b): n for a, b, n in duck_rows(sf001, activity.ACTIVE_ACCOUNTS_ANY_PERIOD_SQL)}
    got = {(a, b): n for a, b, n in activity.folder_active_accounts(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[span] - n) <= 0.05 * n for span, n in exact.items())


def test_the_version_in_force_is_chosen_before_looking_at_nulls(spark):
    versions = [
        ("a", DAY, "eve", "checking", D("1.00")),
        ("a", DAY + timedelta(days=2), None, "savings", D("2.00")),
        ("a", DAY + timedelta(days=4), "eve", "savings", D("3.00")),
    ]
    txns = [(str(i), "a", DAY + timedelta(days=i - 1), D("5.00"), "fee") for i in range(7)]
    t = tables(spark, txns, [], EVE)
    got = historical_ledger.historical_ledger(t["transactions"], spark.createDataFrame(versions, ACCOUNT_VERSIONS), t["customers"])
    assert sorted((r.transaction_id, r.balance) for r in got.collect()) == [("1", D("1.00")), ("2", D("1.00")), ("5", D("3.00")), ("6", D("3.00"))]


def test_repairs_prefer_ids_that_differ_in_case_or_spaces_only(spark):
    accounts = [(i, "eve", "checking", D("0.00")) for i in ("acc_1", "acc_2", "Ünit", "x", "")]
    ids = ["ACC_1 ", "acc_3", "acc_12", "ünt", "far away", "y", "cac_1"]
    t = tables(spark, [(str(n), i, DAY, D("1.00"), "fee") for n, i in enumerate(ids + ids[:1])], accounts)
    got = {r[0]: tuple(r)[1:] for r in orphan_repair.orphan_repairs(t["transactions"], t["accounts"]).collect()}
    assert got == {
        "ACC_1 ": (2, 0, 1, "acc_1"),
        "acc_3": (1, 1, 2, None),
        "acc_12": (1, 1, 2, None),
        "ünt": (1, 1, 1, "Ünit"),
        "far away": (1, None, 0, None),
        "y": (1, 1, 2, None),
        "cac_1": (1, None, 0, None),
    }


def plain_transfers(txns, accounts):
    """Pairs settled one by one from all possible ones."""
    owners = {}
    for account, customer, _, _ in accounts:
        owners.setdefault(account, set()).add(customer)
    rows = sorted(set(txns))
    possible = sorted(
        ((d[2] - w[2]).days, w[2], w[0], d[0], w[1], d[1], w, d)
        for w in rows
        for d in rows
        if w[4].lower() == "withdrawal" and d[4].lower() == "deposit" and w[3] == d[3] > 0 and w[1] != d[1]
        and 0 <= (d[2] - w[2]).days <= 3 and owners.get(w[1], set()) & owners.get(d[1], set())
    )
    used, found = set(), []
    for *_, w, d in possible:
        if w not in used and d not in used:
            used |= {w, d}
            found.append((min(owners[w[1]] & owners[d[1]]), w[3], w[0], w[1], w[2], d[0], d[1], d[2]))
    return found


def test_transfers_match_settling_all_pairs_in_order(spark, scratch):
    draw = random.Random(8)
    accounts = [(f"a{i}", f"c{draw.randrange(5)}", "checking", D("0.00")) for i in range(12)]
    accounts += [("a1", "c4", "savings", D("1.00")), ("a2", "c0", "savings", D("1.00")), ("a3", "c9", "savings", D("1.00"))]
    txns = [
        (str(draw.randrange(150)), f"a{draw.randrange(13)}", DAY + timedelta(days=draw.randrange(9)), D(draw.choice(["5.00", "7.00", "0.00"])), kind)
        for kind in ("Deposit", "withdrawal", "fee")
        for _ in range(130)
    ]
    t = tables(spark, txns + txns[:20], accounts)
    got = internal_transfers.internal_transfers(t["transactions"], t["accounts"], scratch)
    expected = plain_transfers(txns, accounts)
    assert len(expected) > 40
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_only_amounts_moved_both_ways_are_searched_for_transfers(spark, scratch):
    txns = [
        ("1", "a", DAY, D("5.00"), "withdrawal"),
        ("2", "b", DAY, D("5.00"), "deposit"),
        ("3", "a", DAY, D("6.00"), "withdrawal"),  # no such deposit
        ("4", "a", DAY, D("7.00"), "withdrawal"),
        ("5", "a", DAY, D("7.00"), "deposit"),  # into the same account
    ]
    t = tables(spark, txns, [(account, "eve", "checking", D("0.00")) for account in "ab"])
    got = internal_transfers.internal_transfers(t["transactions"], t["accounts"], scratch)
    assert [(r.withdrawal_id, r.deposit_id) for r in got.collect()] == [("1", "2")]
    assert {r.transaction_id for r in spark.read.parquet(f"{scratch}/moves").collect()} == {"1", "2"}


def test_a_pause_ends_a_burst(spark):
    days = [0, 0, 3, 6, 9, 13, 13, 14, 15]  # the pause of four days cuts
    t = tables(spark, [(str(n), "a", DAY + timedelta(days=d), D("2.00"), "fee") for n, d in enumerate(days)], [("a", "eve", "checking", D("0.00"))], EVE)
    got = [tuple(r) for r in activity.activity_bursts(t).collect()]
    assert got == [("a", DAY, DAY + timedelta(days=9), 5, D("10.00"))]


def test_median_of_an_even_number_keeps_three_places(spark):
    amounts = ["-3.00", "0.01", "0.02", "499.00", "1000.01", "9999999999.99"]
    t = tables(spark, [(str(n), "a", DAY, D(a), "fee") for n, a in enumerate(amounts)], [("a", "eve", "checking", D("0.00"))], EVE)
    got = sorted(tuple(r)[1:] for r in activity.customer_medians(build_ledger(t)).collect())
    assert got == [("high", 2, D("5000000500.000")), ("low", 4, D("0.015"))]


def test_keys_match_counting_every_set_of_columns(spark, scratch):
    draw = random.Random(3)
    rows = {(draw.choice(["a", "b", None, "null"]), draw.randrange(12), draw.randrange(9), draw.choice(["", None])) for _ in range(200)}
    columns = ["p", "q", "r", "s"]
    keys = []
    for size in range(1, 5):
        for places in combinations(range(4), size):
            values = [tuple(row[i] for i in places) for row in rows]
            shared = sum(values.count(v) > 1 for v in values)
            if shared <= 0.01 * len(rows) and not any(set(k) <= set(places) for k, _ in keys):
                keys.append((places, shared))
    frame = spark.createDataFrame(sorted(rows, key=str) * 2, "p string, q int, r int, s string")
    got = key_discovery.discover_keys({"made up": frame, "empty": frame.where("false")}, scratch).collect()
    assert sorted(map(tuple, got)) == sorted(("made up", ",".join(columns[i] for i in k), len(rows), n) for k, n in keys)


def test_columns_far_from_a_key_are_left_out_before_all_their_groups_are_counted(spark):
    rows = spark.range(400).selectExpr("id", "id % 40 AS tens", "CAST(if(id < 2, NULL, id) AS string) AS gap")
    assert key_discovery.shared_rows(rows, [("id",), ("tens",), ("gap",), ("tens", "gap")], 4.0) == {("id",): 0, ("gap",): 2, ("tens", "gap"): 0}
