"""Suggestions for transactions whose account id matches no account.

Most unknown ids are known ones with a slip: another case, a space at the end,
one character too many, too few or wrong.  Two ids that differ in one character
become equal when one character is left out of either or both.  So every id is
entered under each form that lacks one character, and only ids that meet under
a form are compared.  The unknown ids are few next to the known ones, so each
task keeps their forms in a hash table and passes the known ones by it, unsorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import complete_rows
from ledgerline.plans.queries import LEDGER_CTE
from ledgerline.plans.tables import load

ORPHAN_ACCOUNT_REPAIR_SQL = f"""WITH {LEDGER_CTE},
known AS (SELECT DISTINCT account_id FROM accounts WHERE account_id IS NOT NULL),
orphans AS (SELECT account_id, count(*) AS n FROM t WHERE account_id NOT IN (SELECT account_id FROM known) GROUP BY 1),
near AS (SELECT * FROM (SELECT o.account_id, k.account_id AS known_id,
    levenshtein(lower(trim(o.account_id, ' ')), lower(trim(k.account_id, ' '))) AS d FROM orphans o, known k) WHERE d <= 1),
best AS (SELECT account_id, min(d) AS d FROM near GROUP BY 1)
SELECT o.account_id, any_value(n) AS transaction_count, CAST(any_value(b.d) AS INTEGER) AS distance, count(known_id) AS candidate_count,
  CASE WHEN count(known_id) = 1 THEN any_value(known_id) END AS suggested_account_id
FROM orphans o LEFT JOIN best b USING (account_id) LEFT JOIN near ON near.account_id = o.account_id AND near.d = b.d
GROUP BY o.account_id"""


def _plain(account_id: str) -> Column:
    return F.lower(F.trim(account_id))


def _forms(text: Column) -> Column:
    """The text and every form of it that lacks one character, as hashes."""
    places = F.when(text == "", F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.char_length(text)))
    shorter = F.transform(places, lambda at: F.xxhash64(F.concat(F.substring(text, 1, at - 1), F.substring(text, at + 1, F.char_length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def orphan_repairs(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per unknown ``account_id`` of the complete transactions, with the account it most likely meant.

    Ids are compared in lower case and without spaces at both ends.
    Candidates are the accounts at the smallest distance, of at most one
    character inserted, deleted or replaced.  ``suggested_account_id`` is
    the candidate if there is exactly one.
    """
    known = accounts.where("account_id is not null").select(F.col("account_id").alias("known_id")).distinct()
    counts = complete_rows(transactions).groupBy("account_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    orphans = counts.join(known, F.col("account_id") == F.col("known_id"), "left_anti")
    met = (
        orphans.select("account_id", F.explode(_forms(_plain("account_id"))).alias("form"))
        .hint("shuffle_hash")
        .join(known.select("known_id", F.explode(_forms(_plain("known_id"))).alias("form")), "form")
        .select("account_id", "known_id")
        .distinct()
        .withColumn("distance", F.levenshtein(_plain("account_id"), _plain("known_id")))
    )

    def at(distance: int) -> Column:
        here = F.col("distance") == distance
        return F.struct(F.lit(distance).alias("distance"), F.count_if(here).alias("n"), F.min(F.when(here, F.col("known_id"))).alias("first"))

    best = met.groupBy("account_id").agg(at(0).alias("same"), at(1).alias("near"))
    best = best.select("account_id", F.when(F.col("same.n") > 0, F.col("same")).when(F.col("near.n") > 0, F.col("near")).alias("best"))
    return orphans.join(best, "account_id", "left").select(
        "account_id",
        "transaction_count",
        "best.distance",
        F.coalesce("best.n", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.when(F.col("best.n") == 1, F.col("best.first")).alias("suggested_account_id"),
    )


def folder_orphan_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested accounts for the folder's transactions without one."""
    return orphan_repairs(load(spark, folder, "transactions"), load(spark, folder, "accounts"))
