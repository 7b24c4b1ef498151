"""Golden tables and edge rules of the ledger and the six published reports."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest

from ledgerline import TableCheckError
from ledgerline.operators import monthly_balances, top_k_per_group, top_per_group, weekly_counts
from ledgerline.plans import analysis_reports, build_ledger, enrichment_reports
from ledgerline.plans.ledger import account_flows
from tests.fixtures import ACCTS, CUSTS, TXNS, tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_golden_analysis_reports(spark):
    reports = analysis_reports(build_ledger(tables(spark)))
    assert rows(reports["total_deposits_withdrawals"], "account_id", "year_month", "total_deposit", "total_withdrawal") == [
        ("chk-anna", "2023-05", D("1200.00"), D("75.50")),
        ("chk-omar", "2023-06", D("0.00"), D("999.99")),
        ("sav-anna", "2023-05", D("640.00"), D("0.00")),
        ("sav-lena", "2023-11", D("2500.00"), D("0.00")),
    ]
    assert rows(reports["avg_transaction_per_customer"], "customer_id", "avg_transaction_amount") == [
        ("anna", D("638.500000")),
        ("lena", D("2500.000000")),
        ("omar", D("510.000000")),
    ]
    assert rows(reports["total_balance_by_account_type"], "account_type", "year_month", "total_balance") == [
        ("checking", "2023-05", D("620.00")),
        ("checking", "2023-06", D("-84.20")),
        ("savings", "2023-05", D("5000.00")),
        ("savings", "2023-11", D("0.00")),
    ]
    types = {f.name: f.dataType.simpleString() for f in reports["total_deposits_withdrawals"].schema.fields}
    assert types["total_deposit"] == "decimal(28,2)"
    assert reports["avg_transaction_per_customer"].schema["avg_transaction_amount"].dataType.simpleString() == "decimal(22,6)"


def test_golden_enrichment_reports(spark):
    reports = enrichment_reports(build_ledger(tables(spark)))
    assert rows(reports["classified_data"], "transaction_id", "classification") == [
        ("7001", "high"), ("7002", "low"), ("7003", "medium"), ("7004", "medium"), ("7005", "low"), ("7006", "high"),
    ]
    assert rows(reports["weekly_aggregates"], "classification", "week_number", "transaction_count") == [
        ("high", 18, 1), ("high", 44, 1), ("low", 22, 1), ("low", 25, 1), ("medium", 18, 1), ("medium", 24, 1),
    ]
    assert rows(reports["largest_transactions"], "classification", "transaction_id") == [
        ("high", "7006"), ("low", "7002"), ("medium", "7004"),
    ]
    assert reports["largest_transactions"].columns == reports["classified_data"].columns


def test_ledger_columns_and_types(spark):
    ledger = build_ledger(tables(spark))
    assert ledger.columns == [
        "customer_id", "account_id", "transaction_id", "transaction_date", "amount", "transaction_type",
        "year_month", "account_type", "balance", "customer_name", "join_date",
    ]
    assert ledger.schema["transaction_date"].dataType.simpleString() == "timestamp"
    assert ledger.schema["join_date"].dataType.simpleString() == "timestamp"
    assert ledger.count() == 6


def test_balance_grain_account_counts_each_account_once(spark):
    txns = [
        ("t1", "a1", date(2024, 5, 1), D("1.00"), "deposit"),
        ("t2", "a1", date(2024, 5, 2), D("1.00"), "deposit"),
        ("t3", "a2", date(2024, 5, 3), D("1.00"), "deposit"),
    ]
    accts = [("a1", "c1", "checking", D("100.00")), ("a2", "c1", "checking", D("100.00"))]
    custs = [("c1", "Made Up", date(2020, 1, 1))]
    ledger = build_ledger(tables(spark, txns, accts, custs))
    assert rows(monthly_balances(ledger), "total_balance") == [(D("300.00"),)]
    assert rows(monthly_balances(ledger, grain="account"), "total_balance") == [(D("200.00"),)]


def test_weeks_ignore_the_year_unless_asked(spark):
    txns = [
        ("t1", "chk-anna", date(2024, 1, 1), D("5.00"), "deposit"),
        ("t2", "chk-anna", date(2024, 12, 30), D("5.00"), "deposit"),
    ]
    classified = enrichment_reports(build_ledger(tables(spark, txns)))["classified_data"]
    assert rows(weekly_counts(classified), "week_number", "transaction_count") == [(1, 2)]
    assert rows(weekly_counts(classified, with_year=True), "iso_year", "week_number", "transaction_count") == [
        (2024, 1, 1),
        (2025, 1, 1),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ties_go_to_smallest_transaction_id_in_string_order(spark, partitions):
    txns = [
        ("9", "chk-anna", date(2024, 1, 1), D("1500.00"), "deposit"),
        ("10", "chk-anna", date(2024, 1, 2), D("1500.00"), "deposit"),
        ("2", "chk-anna", date(2024, 1, 3), D("1400.00"), "deposit"),
    ]
    classified = enrichment_reports(build_ledger(tables(spark, txns)))["classified_data"].repartition(partitions)
    assert rows(top_per_group(classified, "classification"), "transaction_id") == [("10",)]
    ranked = top_k_per_group(classified, "classification", k=2)
    assert rows(ranked, "rank", "transaction_id") == [(1, "10"), (2, "9")]


def test_the_largest_row_is_the_one_ranked_first_also_among_nulls(spark):
    found = [("a", "1", None), ("a", "2", D("-3.00")), ("b", "4", None), ("b", "3", None), (None, "5", D("1.00")), (None, None, D("1.00"))]
    df = spark.createDataFrame(found, "kind string, transaction_id string, amount decimal(18,2)").repartition(3)
    largest = {tuple(r) for r in top_per_group(df, "kind").collect()}
    assert largest == {("a", "2", D("-3.00")), ("b", "3", None), (None, None, D("1.00"))}
    assert largest == {tuple(r) for r in top_k_per_group(df, "kind", k=1).select(*df.columns).collect()}


def test_exact_copies_take_consecutive_ranks(spark):
    row = ("5", "chk-anna", date(2024, 1, 1), D("700.00"), "deposit")
    classified = enrichment_reports(build_ledger(tables(spark, [row, row, row])))["classified_data"]
    ranked = top_k_per_group(classified, "classification", k=2)
    assert rows(ranked, "rank", "transaction_id") == [(1, "5"), (2, "5")]


def test_null_anywhere_drops_the_row_and_cascades(spark):
    custs = [("anna", "Anna Berg", None), ("omar", "", date(2024, 1, 15)), CUSTS[2]]
    ledger = build_ledger(tables(spark, custs=custs))
    assert rows(ledger, "transaction_id") == [("7004",), ("7005",), ("7006",)]


def test_classification_thresholds(spark):
    amounts = ["499.99", "500.00", "1000.00", "1000.01", "-5.00"]
    txns = [(f"t{i}", "chk-anna", date(2024, 1, 1), D(a), "deposit") for i, a in enumerate(amounts)]
    classified = enrichment_reports(build_ledger(tables(spark, txns)))["classified_data"]
    got = dict(rows(classified, "amount", "classification"))
    assert got == {D("499.99"): "low", D("500.00"): "medium", D("1000.00"): "medium", D("1000.01"): "high", D("-5.00"): "low"}


def test_only_lower_casing_normalises_types(spark):
    txns = [
        ("t1", "chk-anna", date(2024, 1, 1), D("10.00"), "DEPOSIT"),
        ("t2", "chk-anna", date(2024, 1, 2), D("20.00"), " deposit"),
        ("t3", "chk-omar", date(2024, 1, 3), D("30.00"), "fee"),
    ]
    flows = analysis_reports(build_ledger(tables(spark, txns)))["total_deposits_withdrawals"]
    assert rows(flows, "account_id", "total_deposit", "total_withdrawal") == [
        ("chk-anna", D("10.00"), D("0.00")),
        ("chk-omar", D("0.00"), D("0.00")),
    ]


def test_duplicate_account_rows_multiply_and_orphans_vanish(spark):
    accts = ACCTS + [ACCTS[0]]
    txns = TXNS + [("7999", "gone", date(2024, 1, 1), D("1.00"), "deposit")]
    ledger = build_ledger(tables(spark, txns, accts))
    ids = [r[0] for r in rows(ledger, "transaction_id")]
    assert ids.count("7001") == 2 and ids.count("7002") == 2 and ids.count("7003") == 1
    assert "7999" not in ids


def test_month_and_week_keys_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        la = rows(enrichment_reports(build_ledger(tables(spark)))["weekly_aggregates"], "classification", "week_number")
        months_la = rows(build_ledger(tables(spark)), "transaction_id", "year_month")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = rows(enrichment_reports(build_ledger(tables(spark)))["weekly_aggregates"], "classification", "week_number")
        months_tokyo = rows(build_ledger(tables(spark)), "transaction_id", "year_month")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert la == tokyo
    assert months_la == months_tokyo
    assert ("7001", "2023-05") in months_la


def test_missing_and_empty_inputs_fail_naming_the_table(spark):
    t = tables(spark)
    with pytest.raises(TableCheckError, match="accounts"):
        build_ledger({"transactions": t["transactions"], "customers": t["customers"]})
    t["customers"] = t["customers"].limit(0)
    with pytest.raises(TableCheckError, match='"customers" is empty'):
        build_ledger(t)


def test_enrichment_rejects_empty_ledger_and_analysis_accepts_it(spark):
    ledger = build_ledger(tables(spark)).limit(0)
    with pytest.raises(TableCheckError, match="ledger"):
        enrichment_reports(ledger)
    assert all(df.count() == 0 for df in analysis_reports(ledger).values())


def test_analysis_lists_every_missing_column(spark):
    ledger = build_ledger(tables(spark)).drop("balance", "account_type")
    with pytest.raises(ValueError, match="account_type, balance"):
        analysis_reports(ledger)


def test_flows_summed_before_the_join_equal_those_of_the_ledger(spark):
    accts = ACCTS + [ACCTS[0], ("sav-anna", "omar", "savings", D("1.00")), ("chk-omar", "nobody", "checking", D("1.00"))]
    t = tables(spark, TXNS + [TXNS[0], ("8000", "gone", date(2023, 5, 1), D("1.00"), "deposit")], accts, CUSTS + [CUSTS[1]])
    columns = ["account_id", "year_month", "total_deposit", "total_withdrawal"]
    flows = account_flows(t)
    assert rows(flows, *columns) == rows(analysis_reports(build_ledger(t))["total_deposits_withdrawals"], *columns)
    assert dict(flows.dtypes)["total_deposit"] == "decimal(28,2)"


def test_text_dates_that_do_not_parse_drop_their_row_without_error(spark):
    # Made-up rows whose dates arrive as text, one of them unreadable.
    txns = spark.createDataFrame(
        [("t1", "chk-anna", "2024-01-15", D("5.00"), "deposit"), ("t2", "chk-anna", "nope", D("6.00"), "deposit")],
        "transaction_id string, account_id string, transaction_date string, amount decimal(18,2), transaction_type string",
    )
    t = tables(spark)
    t["transactions"] = txns
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = rows(build_ledger(t), "transaction_id", "year_month")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("t1", "2024-01")]


def test_normalised_flows_fold_spaces_and_full_width_letters(spark):
    from ledgerline.operators import monthly_flows

    txns = [
        ("t1", "chk-anna", date(2024, 1, 1), D("10.00"), " deposit"),
        ("t2", "chk-anna", date(2024, 1, 2), D("20.00"), "ＤＥＰＯＳＩＴ"),
        ("t3", "chk-anna", date(2024, 1, 3), D("5.00"), "withdrawal "),
        ("t4", "chk-anna", date(2024, 1, 4), D("1.00"), "fee"),
    ]
    ledger = build_ledger(tables(spark, txns))
    assert rows(monthly_flows(ledger), "total_deposit", "total_withdrawal") == [(D("0.00"), D("0.00"))]
    assert rows(monthly_flows(ledger, normalise=True), "total_deposit", "total_withdrawal") == [(D("30.00"), D("5.00"))]
