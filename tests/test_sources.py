"""Typed scans, staging, sinks and the batch job's write rules."""

from __future__ import annotations

import os
from datetime import date
from decimal import Decimal as D

import pytest

from ledgerline import FormatUnavailableError, MissingDestinationError, SchemaMismatchError, SourceNotFoundError
from ledgerline.plans import PUBLISHED_REPORTS, run
from ledgerline.schemas import ACCOUNTS, TRANSACTIONS
from ledgerline.sources import (
    ensure_format,
    outcome_report,
    read_csv,
    read_table,
    read_tables,
    rejected_lines,
    stage_all,
    stage_csv,
    write_table,
    write_tables,
)
from ledgerline.streaming import append_to_table
from tests.fixtures import tables

# Raw delivery lines, made up for the test, with the usual faults.
RAW_TXN_LINES = [
    "transaction_id,account_id,transaction_date,amount,transaction_type",
    "1,acc_1,2024-02-30,1.005,deposit",
    "2,acc_2,2023-02-29,abc,withdrawal",
    "3,acc_3,03/05/2024,$40.00",
    "4,acc_4,nope,99999999999999999999.99,fee,extra",
    "",
    "5,acc_5,2024-01-05,-12.345, Deposit ",
    '6,"acc,6",2024-01-06,12.5,deposit',
    ",,,,",
    "",
]


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_typed_csv_read_nulls_bad_fields_one_by_one(spark, scratch):
    src = os.path.join(scratch, "csv", "2024-01-07")
    write_lines(src, "batch-1.csv", RAW_TXN_LINES)
    got = {r["transaction_id"]: r for r in read_csv(spark, os.path.join(scratch, "csv"), TRANSACTIONS).collect()}
    assert len(got) == 7
    assert got["1"]["transaction_date"] is None and got["1"]["amount"] == D("1.01")
    assert got["2"]["amount"] is None and got["2"]["transaction_type"] == "withdrawal"
    assert got["3"]["transaction_date"] is None and got["3"]["amount"] is None and got["3"]["transaction_type"] is None
    assert got["4"]["amount"] is None and got["4"]["transaction_type"] == "fee"
    assert got["5"]["amount"] == D("-12.35") and got["5"]["transaction_type"] == " Deposit "
    assert got["6"]["account_id"] == "acc,6" and got["6"]["transaction_date"] == date(2024, 1, 6)
    assert got[None]["account_id"] is None


def test_rejected_lines_name_each_problem(spark):
    lines = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(RAW_TXN_LINES)], "file_name string, line_no int, line string"
    )
    got = {r["line_no"]: r["problems"] for r in rejected_lines(lines).collect()}
    assert got == {
        2: ["bad_transaction_date"],
        3: ["bad_transaction_date", "bad_amount"],
        4: ["short", "bad_transaction_date", "bad_amount"],
        5: ["extra", "bad_transaction_date", "bad_amount"],
    }


def test_stage_all_replaces_and_skips_missing_sources(spark, scratch):
    csv = os.path.join(scratch, "csv")
    write_lines(os.path.join(csv, "transactions"), "a.csv", RAW_TXN_LINES)
    write_lines(os.path.join(csv, "accounts"), "a.csv", ["account_id,customer_id,account_type,balance", "a1,c1,savings,1.005"])
    dests = {t: os.path.join(scratch, "staged", t) for t in ("transactions", "accounts", "customers")}
    write_table(spark.createDataFrame([("old", "x", "y", D("1.00"))], ACCOUNTS), dests["accounts"])
    report = stage_all(
        spark,
        {"transactions": os.path.join(csv, "transactions"), "accounts": os.path.join(csv, "accounts"), "customers": os.path.join(csv, "nowhere")},
        dests,
    )
    assert report.skipped == ["customers"]
    counts = dict((r["table_name"], r["row_count"]) for r in report.row_counts(spark).collect())
    assert counts == {"transactions": 7, "accounts": 1}
    assert spark.read.parquet(dests["accounts"]).collect()[0]["balance"] == D("1.01")
    assert not os.path.exists(dests["customers"])


def test_rerun_of_staging_leaves_one_clean_copy(spark, scratch):
    csv = os.path.join(scratch, "csv")
    write_lines(csv, "a.csv", RAW_TXN_LINES)
    dest = os.path.join(scratch, "staged")
    os.makedirs(os.path.join(dest, "_temporary", "0"))
    write_lines(os.path.join(dest, "_temporary", "0"), "part-0.parquet", ["left by a stopped write"])
    stage_csv(spark, csv, TRANSACTIONS, dest)
    assert stage_csv(spark, csv, TRANSACTIONS, dest).count() == 7


def test_parquet_scan_missing_column_reads_null_and_strict_names_it(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("1", "a", date(2024, 1, 1), 5)], "transaction_id string, account_id string, transaction_date date, amount int").write.parquet(path)
    loose = read_table(spark, path, TRANSACTIONS).collect()
    assert loose[0]["transaction_type"] is None
    with pytest.raises(SchemaMismatchError) as err:
        read_table(spark, path, TRANSACTIONS, strict=True)
    assert set(err.value.problems) == {"amount", "transaction_type"}


def test_missing_parquet_location_fails(spark, scratch):
    with pytest.raises(SourceNotFoundError):
        read_table(spark, os.path.join(scratch, "absent"), TRANSACTIONS)
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(SourceNotFoundError):
        read_tables(spark, {"transactions": empty, "accounts": empty, "customers": empty})
    with pytest.raises(ValueError, match="no location"):
        read_tables(spark, {"transactions": empty})


def test_empty_table_is_skipped_and_destination_untouched(spark, scratch):
    old = os.path.join(scratch, "old")
    write_table(spark.createDataFrame([("c", D("1.000000"))], "customer_id string, avg_transaction_amount decimal(22,6)"), old)
    new = os.path.join(scratch, "new")
    empty = spark.createDataFrame([], "customer_id string, avg_transaction_amount decimal(22,6)")
    full = spark.createDataFrame([("d", D("2.000000"))], "customer_id string, avg_transaction_amount decimal(22,6)")
    out = write_tables(spark, {"a": empty, "b": empty, "c": full}, {"a": old, "b": new, "c": os.path.join(scratch, "c")})
    assert [o.status for o in out] == ["skipped", "skipped", "written"]
    assert spark.read.parquet(old).collect()[0]["customer_id"] == "c"
    assert not os.path.exists(new)
    report = {r["report"]: (r["status"], r["row_count"]) for r in outcome_report(spark, out).collect()}
    assert report == {"a": ("skipped", 0), "b": ("skipped", 0), "c": ("written", 1)}


def test_missing_destination_fails_before_any_write(spark, scratch):
    full = spark.createDataFrame([("d",)], "x string")
    first = os.path.join(scratch, "first")
    with pytest.raises(MissingDestinationError, match="second"):
        write_tables(spark, {"first": full, "second": full}, {"first": first})
    assert not os.path.exists(first)


def test_unavailable_table_format_fails_clearly(spark, scratch):
    with pytest.raises(FormatUnavailableError):
        ensure_format(spark, "delta")
    full = spark.createDataFrame([("d",)], "x string")
    dest = os.path.join(scratch, "d")
    with pytest.raises(FormatUnavailableError):
        write_tables(spark, {"t": full}, {"t": dest}, fmt="delta")
    assert not os.path.exists(dest)


def _sources(spark, scratch, t):
    paths = {}
    for name, df in t.items():
        paths[name] = os.path.join(scratch, "in", name)
        write_table(df, paths[name])
    return paths


def test_job_writes_six_tables_and_reruns_cleanly(spark, scratch):
    sources = _sources(spark, scratch, tables(spark))
    dests = {n: os.path.join(scratch, "out", n) for n in PUBLISHED_REPORTS}
    first = {r["table_name"]: (r["row_count"], r["control_total"]) for r in run(spark, sources, dests).collect()}
    again = {r["table_name"]: (r["row_count"], r["control_total"]) for r in run(spark, sources, dests).collect()}
    assert first == again
    assert first["classified_data"] == (6, D("5435.500000"))
    assert first["weekly_aggregates"] == (6, D("6.000000"))
    assert first["total_deposits_withdrawals"] == (4, D("5415.490000"))
    assert first["avg_transaction_per_customer"][0] == 3


def test_job_fails_before_writing_on_an_empty_ledger_or_missing_destination(spark, scratch):
    t = tables(spark)
    t["accounts"] = spark.createDataFrame([("gone", "anna", "checking", D("1.00"))], ACCOUNTS)
    sources = _sources(spark, scratch, t)
    dests = {n: os.path.join(scratch, "out", n) for n in PUBLISHED_REPORTS}
    with pytest.raises(ValueError, match="ledger"):
        run(spark, sources, dests)
    assert not os.path.exists(os.path.join(scratch, "out"))
    del dests["avg_transaction_per_customer"]
    with pytest.raises(MissingDestinationError):
        run(spark, sources, dests)
    assert not os.path.exists(os.path.join(scratch, "out"))


def test_job_writes_the_quarantine_beside_the_reports(spark, scratch):
    t = tables(spark)
    t["transactions"] = t["transactions"].union(
        spark.createDataFrame([("trans_009", None, date(2024, 1, 1), D("1.00"), "deposit")], TRANSACTIONS)
    )
    sources = _sources(spark, scratch, t)
    dests = {n: os.path.join(scratch, "out", n) for n in PUBLISHED_REPORTS}
    quarantine = os.path.join(scratch, "out", "quarantine")
    run(spark, sources, dests, quarantine=quarantine).collect()
    rows = spark.read.parquet(quarantine).collect()
    assert [(r["transaction_id"], list(r["null_columns"])) for r in rows] == [("trans_009", ["account_id"])]


def test_rejected_lines_quarantine_is_written(spark, scratch):
    from ledgerline.sources import quarantine_rejected_lines

    lines = spark.createDataFrame(
        [("f.csv", i + 1, line) for i, line in enumerate(RAW_TXN_LINES)], "file_name string, line_no int, line string"
    )
    out = quarantine_rejected_lines(spark, lines, os.path.join(scratch, "rejected"))
    assert sorted(r["line_no"] for r in out.collect()) == [2, 3, 4, 5]


def test_job_can_partition_a_report_without_changing_it(spark, scratch):
    sources = _sources(spark, scratch, tables(spark))
    flat = {n: os.path.join(scratch, "flat", n) for n in PUBLISHED_REPORTS}
    split = {n: os.path.join(scratch, "split", n) for n in PUBLISHED_REPORTS}
    a = {tuple(r) for r in run(spark, sources, flat).collect()}
    b = {tuple(r) for r in run(spark, sources, split, partition_by={"classified_data": ["year_month"]}).collect()}
    assert a == b
    assert os.path.isdir(os.path.join(split["classified_data"], "year_month=2023-05"))


def test_run_from_csv_stages_then_reads_only_the_staged_tables(spark, scratch):
    from ledgerline.plans import run_from_csv

    # Made-up raw deliveries for the test.
    raw = {
        "transactions": ["transaction_id,account_id,transaction_date,amount,transaction_type",
                         "1,a1,2024-01-15,1500.00,deposit", "2,a1,2024-02-30,5.00,deposit", "3,a2,2024-01-20,600.00,Withdrawal"],
        "accounts": ["account_id,customer_id,account_type,balance", "a1,c1,checking,10.00", "a2,c2,savings,n/a"],
        "customers": ["customer_id,customer_name,join_date", 'c1,"Doe, Jane",2020-01-01', "c2,Roe,2021-01-01"],
    }
    csv = {}
    for name, lines in raw.items():
        csv[name] = os.path.join(scratch, "raw", name)
        write_lines(csv[name], "part.csv", lines)
    staged = {name: os.path.join(scratch, "staged", name) for name in raw}
    dests = {n: os.path.join(scratch, "out", n) for n in PUBLISHED_REPORTS}
    got = {r["table_name"]: (r["row_count"], r["control_total"]) for r in run_from_csv(spark, csv, staged, dests).collect()}
    # Only transaction 1 survives: 2 has an impossible date, 3 belongs to an account without a balance.
    assert got["classified_data"] == (1, D("1500.000000"))
    assert spark.read.parquet(staged["transactions"]).count() == 3


@pytest.mark.parametrize("made", [True, False])
def test_a_source_without_files_keeps_its_staged_table(spark, scratch, made):
    from ledgerline.sources import stage_all

    raw, staged = os.path.join(scratch, "raw"), os.path.join(scratch, "staged")
    if made:
        os.makedirs(raw)
    spark.range(3).write.parquet(staged)
    report = stage_all(spark, {"transactions": raw}, {"transactions": staged}, names=("transactions",))
    assert report.skipped == ["transactions"] and spark.read.parquet(staged).count() == 3


def test_one_bad_file_among_several_fails_the_strict_scan(spark, scratch):
    from ledgerline.errors import SchemaMismatchError

    good = tables(spark)["transactions"]
    path = os.path.join(scratch, "table")
    good.coalesce(1).write.parquet(path)
    good.drop("transaction_type").withColumn("amount", good.amount.cast("double")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="amount") as error:
        read_table(spark, path, TRANSACTIONS, strict=True)
    assert set(error.value.problems) == {"amount", "transaction_type"}


def test_only_plain_amounts_are_read(spark, scratch):
    # Made-up lines with amounts in other forms.
    amounts = {"1E5": None, '"1,234.50"': None, "+5": None, ".5": None, "1.005": D("1.01"), "-7": D("-7.00"), "": None}
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/a.csv", "w", encoding="utf-8") as file:
        file.write("header\n" + "".join(f"{i},a,2024-01-01,{a},fee\n" for i, a in enumerate(amounts)))
    got = {int(r.transaction_id): r.amount for r in read_csv(spark, f"{scratch}/csv", TRANSACTIONS).collect()}
    assert got == dict(enumerate(amounts.values()))


def test_a_repeated_merge_counts_once(spark, scratch):
    from ledgerline.operators import monthly_flows
    from ledgerline.plans import build_ledger
    from ledgerline.plans.incremental import merge_monthly_flows, write_monthly_flows

    ledger, path = build_ledger(tables(spark)), os.path.join(scratch, "flows")
    write_monthly_flows(monthly_flows(ledger), path)
    merge_monthly_flows(spark, path, ledger.where("account_id = 'chk-anna'"), f"{scratch}/work")
    again = merge_monthly_flows(spark, path, ledger.where("account_id = 'chk-anna'"), f"{scratch}/work")
    totals = {r.account_id: r.total_deposit for r in again.collect()}
    assert totals == {"chk-anna": D("2400.00"), "sav-anna": D("640.00"), "chk-omar": D("0.00"), "sav-lena": D("2500.00")}


def test_an_empty_ledger_exports_nothing(spark, scratch):
    from ledgerline.plans.job import export
    from ledgerline.plans.reports import PUBLISHED_REPORTS

    t = tables(spark, txns=[("1", "gone", date(2024, 1, 1), D("1.00"), "fee")])
    outcomes = export(spark, t, {name: f"{scratch}/out/{name}" for name in PUBLISHED_REPORTS})
    assert [o.status for o in outcomes] == ["skipped"] * 6 and not os.path.exists(f"{scratch}/out")


def test_tables_and_streams_are_written_compactly(spark, scratch):
    import pyarrow.parquet as pq

    write_table(spark.range(10), f"{scratch}/table")
    append_to_table(spark.readStream.schema("id long").parquet(f"{scratch}/table"), f"{scratch}/stream", f"{scratch}/progress").awaitTermination()
    for name in ("table", "stream"):
        files = spark.read.parquet(f"{scratch}/{name}").inputFiles()
        assert {pq.ParquetFile(path.removeprefix("file://")).metadata.row_group(0).column(0).compression for path in files} == {"ZSTD"}
