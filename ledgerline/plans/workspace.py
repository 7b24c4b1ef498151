"""Where a run writes its outputs when the caller names no destination.

The folder is read from the session: the shared checkpoint directory the
cluster configures (``spark.checkpoint.dir``), or else the SQL warehouse
directory.  Each run takes a fresh subfolder, so runs never overwrite each
other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerline.errors import LedgerError


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for job outputs."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    base = base or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise LedgerError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def run_folder(spark: SparkSession, prefix: str = "ledgerline") -> str:
    """A fresh folder under the session's shared folder, for one run's outputs."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
