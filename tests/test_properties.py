"""Random small tables: the ledger and the six reports against a brute-force computation."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import analysis_reports, build_ledger, enrichment_reports
from ledgerline.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS

# Small key and value domains so that keys collide, rows repeat and thresholds are hit.
ACC = st.sampled_from(["a1", "a2", "A1", "a1 ", "a3"])
CUST = st.sampled_from(["c1", "c2", "c3"])
TYPE = st.sampled_from(["deposit", "Deposit", "WITHDRAWAL", "withdrawal", " deposit", "fee", "ｄｅｐｏｓｉｔ"])
AMOUNT = st.sampled_from(["499.99", "500.00", "1000.00", "1000.01", "-5.00", "0.00", "12.34", "99999999.99"]).map(Decimal)
DAY = st.integers(min_value=0, max_value=800).map(lambda n: date(2023, 12, 25) + timedelta(days=n))


def maybe(s):
    return st.one_of(st.none(), s, s, s, s)


txn_rows = st.lists(
    st.tuples(maybe(st.sampled_from(["1", "2", "9", "10", "11"])), maybe(ACC), maybe(DAY), maybe(AMOUNT), maybe(TYPE)),
    min_size=1,
    max_size=25,
)
acct_rows = st.lists(st.tuples(maybe(ACC), maybe(CUST), maybe(st.sampled_from(["checking", "savings", "Savings"])), maybe(AMOUNT)), min_size=1, max_size=8)
cust_rows = st.lists(st.tuples(maybe(CUST), maybe(st.sampled_from(["Ann", "", " "])), maybe(DAY)), min_size=1, max_size=5)


def complete(rows):
    return [r for r in rows if all(v is not None for v in r)]


def brute_force(txns, accts, custs):
    ledger = []
    for t in complete(txns):
        for a in complete(accts):
            if t[1] != a[0]:
                continue
            for c in complete(custs):
                if a[1] == c[0]:
                    ts = datetime(t[2].year, t[2].month, t[2].day)
                    ledger.append((c[0], t[1], t[0], ts, t[3], t[4], f"{t[2].year:04d}-{t[2].month:02d}", a[2], a[3], c[1], datetime(c[2].year, c[2].month, c[2].day)))
    flows, balances, sums = defaultdict(lambda: [Decimal("0.00"), Decimal("0.00")]), defaultdict(Decimal), defaultdict(list)
    weekly, best = Counter(), {}
    for r in ledger:
        kind = r[5].lower()
        f = flows[(r[1], r[6])]
        if kind == "deposit":
            f[0] += r[4]
        elif kind == "withdrawal":
            f[1] += r[4]
        balances[(r[7], r[6])] += r[8]
        sums[r[0]].append(r[4])
        cls = "high" if r[4] > 1000 else "medium" if r[4] >= 500 else "low"
        weekly[(cls, r[3].isocalendar()[1])] += 1
        row = r + (cls,)
        key = (-r[4], r[2], r[0], r[1], r[3], r[5], r[6], r[7], r[8], r[9], r[10], cls)
        if cls not in best or key < best[cls][0]:
            best[cls] = (key, row)
    averages = {k: (sum(v) / len(v)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) for k, v in sums.items()}
    return {
        "ledger": Counter(ledger),
        "total_deposits_withdrawals": Counter((k[0], k[1], v[0], v[1]) for k, v in flows.items()),
        "total_balance_by_account_type": Counter((k[0], k[1], v) for k, v in balances.items()),
        "avg_transaction_per_customer": Counter(averages.items()),
        "weekly_aggregates": Counter((k[0], k[1], v) for k, v in weekly.items()),
        "largest_transactions": Counter(v[1] for v in best.values()),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(txns=txn_rows, accts=acct_rows, custs=cust_rows)
def test_reports_equal_brute_force(spark, txns, accts, custs):
    tables = {
        "transactions": spark.createDataFrame(txns, TRANSACTIONS).repartition(3),
        "accounts": spark.createDataFrame(accts, ACCOUNTS),
        "customers": spark.createDataFrame(custs, CUSTOMERS),
    }
    expected = brute_force(txns, accts, custs)
    ledger = build_ledger(tables, check=False)
    assert Counter(tuple(r) for r in ledger.collect()) == expected["ledger"]
    got = {**analysis_reports(ledger)}
    if expected["ledger"]:
        got.update(enrichment_reports(ledger))
    for name, df in got.items():
        if name in expected:
            assert Counter(tuple(r) for r in df.collect()) == expected[name], name
