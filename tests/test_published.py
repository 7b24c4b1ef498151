"""Published reports written on their own, and the number of threads that a scan of many files takes."""

from __future__ import annotations

import threading

import pytest

from ledgerline.concurrency import MOST_THREADS, run_concurrently
from ledgerline.plans import published, queries
from ledgerline.plans.reports import PUBLISHED_REPORTS
from tests.conftest import as_multiset


@pytest.mark.parametrize("name", PUBLISHED_REPORTS)
def test_each_report_is_read_back_from_its_own_table(spark, sf001, name):
    written = getattr(published, name)(spark, sf001)
    folders = {file.rsplit("/", 2)[-2] for file in written.inputFiles()}
    assert folders == {name}
    expected = getattr(queries, name)(spark, sf001)
    assert written.columns == expected.columns
    assert as_multiset(written.collect()) == as_multiset(expected.collect())


def test_many_jobs_share_a_fixed_number_of_threads():
    seen = set()
    assert run_concurrently([lambda i=i: (seen.add(threading.get_ident()), i)[1] for i in range(400)]) == list(range(400))
    assert len(seen) <= MOST_THREADS
