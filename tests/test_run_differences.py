"""Comparing the reports of two runs row by row."""

from __future__ import annotations

from collections import Counter

from ledgerline.plans import run_differences


def test_repeated_rows_and_nulls_are_counted(spark, scratch):
    first = [("a", 1), ("a", 1), ("a", 1), (None, 2), ("b", None), ("A", 1)]
    second = [("a", 1), (None, 2), (None, 2), ("b", None), ("a ", 1)]
    frames = [spark.createDataFrame(rows, "name string, n int") for rows in (first, second)]
    got = run_differences.compare_reports({"made_up": frames[0]}, {"made_up": frames[1]}, scratch).collect()
    assert [tuple(r) for r in got] == [("made_up", 3, 3, 2)]
    left = Counter({(r.name, r.n, r.run): r.times for r in spark.read.parquet(f"{scratch}/made_up").collect()})
    expected = {(*row, "first"): n for row, n in (Counter(first) - Counter(second)).items()}
    assert left == Counter(expected | {(*row, "second"): n for row, n in (Counter(second) - Counter(first)).items()})


def test_a_run_does_not_differ_from_itself(spark, scratch):
    rows = {"made_up": spark.createDataFrame([("a", 1), ("a", 1)], "name string, n int"), "empty": spark.createDataFrame([], "name string")}
    got = run_differences.compare_reports(rows, rows, scratch).collect()
    assert sorted(map(tuple, got)) == [("empty", 0, 0, 0), ("made_up", 2, 0, 0)]
