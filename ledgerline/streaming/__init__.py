"""Structured Streaming: the ledger and its reports over arriving transaction files."""

from ledgerline.streaming.arrival_alerts import arrival_alerts
from ledgerline.streaming.ledger_stream import (
    append_to_table,
    ledger_stream,
    monthly_flows_finalised,
    read_latest,
    read_ledger,
    read_transaction_csv,
    read_transactions,
    snapshot_latest,
    upsert_changes,
)

__all__ = [
    "append_to_table",
    "arrival_alerts",
    "ledger_stream",
    "monthly_flows_finalised",
    "read_latest",
    "read_ledger",
    "read_transaction_csv",
    "read_transactions",
    "snapshot_latest",
    "upsert_changes",
]
