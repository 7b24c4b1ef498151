"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.plans import orphan_repair
from ledgerline.plans import queries as q
from tests.conftest import folder


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_null_filters_reach_the_parquet_scan(spark):
    text = plan_text(q.complete_transactions(spark, folder("sf0.01")))
    for c in ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type"]:
        assert f"IsNotNull({c})" in text


def test_top_k_limits_each_partition_before_the_shuffle(spark, no_broadcast):
    text = plan_text(q.top_k_transactions_per_class(spark, folder("sf0.01")))
    head = text.split("\n\n")[0]
    assert head.count("WindowGroupLimit") == 2


def test_largest_rows_take_one_run_of_the_joins(spark, no_broadcast):
    head, details = plan_text(q.largest_transactions(spark, folder("sf0.01"))).split("\n\n", 1)
    assert head.count("SortMergeJoin") == 1 and head.count("ShuffledHashJoin") == 1 and head.count("ObjectHashAggregate") == 2
    assert len([b for b in details.split("\n\n") if "Scan parquet" in b and "txns.parquet" in b]) == 1


def test_transactions_are_shuffled_once_for_the_ledger(spark, no_broadcast):
    head, details = plan_text(q.build_ledger_query(spark, folder("sf0.01"))).split("\n\n", 1)
    assert head.count("SortMergeJoin") == 1 and head.count("ShuffledHashJoin") == 1
    assert len([b for b in details.split("\n\n") if "Scan parquet" in b and "txns.parquet" in b]) == 1


@pytest.mark.parametrize("query", [q.balance_by_account_type_per_account, q.customer_monthly_activity, q.largest_transaction_per_month])
def test_ledger_rows_are_never_sorted(spark, no_broadcast, query):
    """The only sorts are those of accounts and customers, for their join."""
    head = plan_text(query(spark, folder("sf0.01"))).split("\n\n")[0]
    lines = [line.split("(")[0].strip(" *+-:|") for line in head.splitlines()]
    assert lines.count("Sort") == 2 and "SortAggregate" not in lines and "Window" not in lines


def test_account_flows_are_summed_before_the_join(spark, no_broadcast):
    """Between the scan of the transactions and the join lies an aggregation."""
    head = plan_text(q.total_deposits_withdrawals(spark, folder("sf0.01"))).split("\n\n")[0]
    upper = head[: head.index("SortMergeJoin")]
    assert "HashAggregate" not in upper and head.count("HashAggregate") >= 4


@pytest.mark.parametrize(
    "query",
    [q.build_ledger_query, q.total_deposits_withdrawals, q.weekly_aggregates, q.largest_transactions, q.csv_rejected_lines],
)
def test_no_python_runs_per_row(spark, query):
    text = plan_text(query(spark, folder("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_the_month_is_added_after_the_join(spark, no_broadcast):
    """It follows from the date, so no shuffle carries it."""
    details = plan_text(q.build_ledger_query(spark, folder("sf0.01"))).split("\n\n")
    exchanges = [b for b in details if ") Exchange" in b and "transaction_date" in b]
    assert exchanges and not [b for b in exchanges if "year_month" in b]


def test_known_accounts_are_not_sorted_for_repairs(spark, no_broadcast):
    """The forms of the known ids pass a hash table of the unknown ones."""
    head = plan_text(orphan_repair.folder_orphan_repairs(spark, folder("sf0.01"))).split("\n\n")[0]
    assert head.count("ShuffledHashJoin") == 1


def test_customer_activity_keeps_one_sum_per_account_and_month(spark, no_broadcast):
    details = plan_text(q.customer_monthly_activity(spark, folder("sf0.01"))).split("\n\n")
    first = next(b for b in details if "HashAggregate" in b and "partial_count(1)" in b)
    assert first.count("partial_sum(") == 1
