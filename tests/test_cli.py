"""The command line stages raw files and runs the job end to end."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Made-up raw deliveries for the test.
FILES = {
    "transactions": [
        "transaction_id,account_id,transaction_date,amount,transaction_type",
        "1,a1,2024-01-15,1500.00,deposit",
        "2,a1,2024-01-20,100.00,withdrawal",
        "3,a2,2024-02-01,700.00,fee",
    ],
    "accounts": ["account_id,customer_id,account_type,balance", "a1,c1,checking,10.00", "a2,c2,savings,5.00"],
    "customers": ["customer_id,customer_name,join_date", 'c1,"Doe, Jane",2020-01-01', "c2,Roe,2021-01-01"],
}


def _cli(args, scratch):
    env = dict(os.environ, PYTHONPATH=REPO)
    conf = ["--conf", "spark.ui.enabled=false", "--conf", "spark.master=local[2]", "--conf", f"spark.sql.warehouse.dir={scratch}/wh"]
    return subprocess.run([sys.executable, "-m", "ledgerline", *conf, *args], env=env, capture_output=True, text=True, timeout=600)


def test_stage_then_run(scratch):
    for name, lines in FILES.items():
        os.makedirs(f"{scratch}/raw/{name}")
        with open(f"{scratch}/raw/{name}/part.csv", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    stage = ["stage"]
    for name in FILES:
        stage += ["--source", f"{name}={scratch}/raw/{name}", "--dest", f"{name}={scratch}/staged/{name}"]
    done = _cli(stage, scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    job = ["run", "--quarantine", f"{scratch}/out/quarantine", "--partition", "classified_data=year_month"]
    for name in FILES:
        job += ["--source", f"{name}={scratch}/staged/{name}"]
    for report in ["classified_data", "weekly_aggregates", "largest_transactions", "total_deposits_withdrawals",
                   "total_balance_by_account_type", "avg_transaction_per_customer"]:
        job += ["--dest", f"{report}={scratch}/out/{report}"]
    done = _cli(job, scratch)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "classified_data" in done.stdout and "2300.000000" in done.stdout
    assert os.path.exists(f"{scratch}/out/avg_transaction_per_customer/_SUCCESS")
    assert os.path.isdir(f"{scratch}/out/classified_data/year_month=2024-01")
