"""The risk that accounts go quiet, on data whose accounts have known habits."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from ledgerline.plans.quiet_accounts import folder_quiet_account_risk, quiet_account_risk
from tests.conftest import duck_rows, folder

SCHEMA = "account_id string, transaction_date timestamp"
RANKED_BY_ROWS = """
WITH t AS (SELECT account_id, CAST(transaction_date AS DATE) AS day FROM ledger),
     p AS (SELECT max(day) - 89 AS start FROM t)
SELECT account_id, count(*) FILTER (day < start), count(*) FILTER (day >= start) = 0
FROM t, p GROUP BY 1 HAVING count(*) FILTER (day < start) > 0"""


def share_in_order(rows):
    """The share of pairs of a quiet and an active account in which the quiet one has the higher risk."""
    quiet, active = ([risk for risk, went_quiet in rows if went_quiet is kind] for kind in (True, False))
    if not quiet or not active:
        return None
    return sum((q > a) + (q == a) / 2 for q in quiet for a in active) / len(quiet) / len(active)


def test_accounts_that_stopped_have_the_higher_risk(spark):
    draw = random.Random(3)
    rows = []
    for account in range(300):
        last = draw.choice([800, draw.randint(50, 800)])
        rows += [(f"a{account}", datetime(2021, 1, 1) + timedelta(d)) for d in range(draw.randint(0, 40), last, draw.randint(5, 40))]
    got = quiet_account_risk(spark.createDataFrame(rows, SCHEMA)).collect()
    assert share_in_order([(r.risk, r.went_quiet) for r in got]) > 0.85
    assert all(0 <= r.risk <= 1 for r in got)


def test_without_examples_the_risk_falls_with_the_number_of_rows(spark):
    day = datetime(2023, 1, 1)
    rows = [("busy", day), ("busy", day), ("rare", day), ("new", day + timedelta(95))]
    got = {r.account_id: (r.went_quiet, r.risk) for r in quiet_account_risk(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"busy": (True, pytest.approx(1 / 3)), "rare": (True, 0.5)}
    assert quiet_account_risk(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_risk_orders_accounts_about_as_well_as_their_number_of_rows(spark, data):
    from ledgerline.plans.queries import BUILD_LEDGER_SQL

    got = {r.account_id: r for r in folder_quiet_account_risk(spark, folder(data)).collect()}
    want = duck_rows(folder(data), f"WITH ledger AS ({BUILD_LEDGER_SQL}) {RANKED_BY_ROWS.replace('WITH t', ', t', 1).lstrip()}")
    assert {a: r.went_quiet for a, r in got.items()} == {a: quiet for a, _, quiet in want}
    plain = share_in_order([(-n, quiet) for _, n, quiet in want])
    if plain is not None:
        assert share_in_order([(r.risk, r.went_quiet) for r in got.values()]) >= plain - 0.03
