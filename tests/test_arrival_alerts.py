"""Alerts on arriving transactions, against a plain comparison of every pair of rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from ledgerline.streaming import append_to_table
from ledgerline.streaming.arrival_alerts import GROUPS, arrival_alerts

SCHEMA = (
    "file_name string, line_no int, transaction_id string, account_id string, transaction_date date, "
    "amount decimal(18,2), transaction_type string"
)


def plain_alerts(rows):
    rows = sorted((r for r in rows if None not in r), key=lambda r: r[:2])
    for i, row in enumerate(rows):
        past = [p[5] for p in rows[:i] if p[3] == row[3] and 1 <= (row[4] - p[4]).days <= 90]
        if len(past) >= 5 and sum(past) > 0 and row[5] * len(past) > 10 * sum(past):
            yield (*row, len(past), (sum(past) / len(past)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def test_alerts_over_several_deliveries_match_a_plain_comparison(spark, scratch):
    draw = random.Random(7)
    rows = []
    for file in range(6):
        for line in range(2, 80):
            day = date(2023, 1, 1) + timedelta(draw.randint(0, 40) + 25 * file - draw.choice([0, 0, 0, 60]))
            amount = Decimal(draw.randint(-500, 3000) if draw.random() < 0.9 else 99999) / 100
            rows.append((f"{file}.csv", line, f"t{draw.randint(0, 99)}", draw.choice("aaab"), day, amount, "deposit"))
    largest = Decimal("9999999999999999.99")
    rows += [("6.csv", i, "big", "c", date(2023, 1, i), largest, "deposit") for i in range(1, 20)]
    rows += [("6.csv", 30, None, "a", date(2023, 5, 1), largest, "deposit"), ("6.csv", 31, "x", "a", None, largest, "deposit")]
    rows.append(rows[100])  # a repeated row
    for delivery in (("0", "1"), ("2",), ("3", "4", "5", "6")):  # the stream stops and resumes in between
        part = [r for r in rows if r[0][0] in delivery]
        draw.shuffle(part)
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        arriving = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")
        append_to_table(arrival_alerts(arriving), f"{scratch}/alerts", f"{scratch}/progress").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    assert got == sorted(plain_alerts(rows)) and len(got) > 10


def test_many_accounts_share_few_states(spark, scratch):
    rows = spark.range(6000).selectExpr(
        "'0.csv' AS file_name", "CAST(id AS int) AS line_no", "'t' AS transaction_id", "CAST(id AS string) AS account_id",
        "DATE'2023-01-01' AS transaction_date", "CAST(1 AS decimal(18,2)) AS amount", "'deposit' AS transaction_type",
    )
    rows.write.parquet(f"{scratch}/in")
    query = append_to_table(arrival_alerts(spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in")), f"{scratch}/alerts", f"{scratch}/progress")
    query.awaitTermination()
    states = max(progress["stateOperators"][0]["numRowsTotal"] for progress in query.recentProgress if progress["stateOperators"])
    assert 0 < states <= GROUPS < 6000
