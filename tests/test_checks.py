"""Status reports and gates for tables and columns."""

from __future__ import annotations

import pytest

from ledgerline import MissingColumnsError, TableCheckError
from ledgerline.operators import column_presence, require_columns, require_tables, table_status, table_statuses
from ledgerline.schemas import ACCOUNTS, TRANSACTIONS
from tests.fixtures import tables


def test_statuses_tell_missing_empty_and_ok(spark):
    t = tables(spark)
    nulls_only = spark.createDataFrame([(None, None, None, None)], ACCOUNTS)
    given = {"transactions": t["transactions"], "accounts": nulls_only, "customers": t["customers"].limit(0)}
    got = {r["table_name"]: r["status"] for r in table_statuses(spark, given, ["transactions", "accounts", "customers", "ledger"]).collect()}
    assert got == {"transactions": "ok", "accounts": "ok", "customers": "empty", "ledger": "missing"}
    assert table_status(None) == "missing"


def test_gate_names_the_first_failing_table(spark):
    t = tables(spark)
    t["accounts"] = spark.createDataFrame([], ACCOUNTS)
    t["customers"] = None
    with pytest.raises(TableCheckError) as err:
        require_tables(t, ["transactions", "accounts", "customers"])
    assert err.value.table == "accounts" and err.value.status == "empty"


def test_column_presence_is_case_sensitive_and_the_gate_lists_all(spark):
    df = spark.createDataFrame([], TRANSACTIONS).withColumnRenamed("amount", "Amount")
    got = {r["column_name"]: r["present"] for r in column_presence(spark, df, ["amount", "account_id", "balance"]).collect()}
    assert got == {"amount": False, "account_id": True, "balance": False}
    with pytest.raises(MissingColumnsError) as err:
        require_columns(df, ["amount", "account_id", "balance"])
    assert err.value.missing == ["amount", "balance"]
