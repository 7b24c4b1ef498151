"""Ready-made queries over a data folder of staged tables.

Each function takes a session and the folder holding the staged tables (see
``ledgerline.plans.tables``) and returns a lazy DataFrame.  The functions
only wire the operators together; the operators hold the logic.

Beside several queries sits a DuckDB statement over views named ``txns``,
``accounts``, ``customers`` and ``txn_lines`` that states the same result
in plain SQL.  The tests run both and compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import (
    approx_amount_quantiles,
    approx_distinct_accounts,
    class_counts_per_month,
    customer_activity,
    customer_averages,
    monthly_balances,
    monthly_flows,
    weekly_counts,
)
from ledgerline.operators.checks import column_presence, require_tables, table_statuses
from ledgerline.operators.cleaning import (
    classify,
    complete_rows,
    dates_to_timestamps,
    incomplete_rows,
    with_month,
    with_week,
)
from ledgerline.operators.quality import (
    accounts_without_customer,
    before_join_date,
    conflicting_versions,
    dormant_accounts,
    duplicate_account_keys,
    duplicate_transactions,
    joined_row_counts,
    orphan_transactions,
    row_loss_by_stage,
    type_mapping,
    unrecognised_types,
)
from ledgerline.operators.ranking import top_k_per_group, top_per_group
from ledgerline.concurrency import run_concurrently
from ledgerline.errors import TableCheckError
from ledgerline.functions.columns import ASCII_LETTERS, FULL_WIDTH_LETTERS
from ledgerline.plans.job import export, ledger_is_empty, run
from ledgerline.plans.ledger import account_flows, build_ledger
from ledgerline.plans.reports import (
    PUBLISHED_REPORTS,
    analysis_reports,
    classified_reports,
    summarise,
)
from ledgerline.plans.workspace import run_folder
from ledgerline.plans.tables import load, load_lines, load_sources, source_paths
from ledgerline.schemas import ANALYSIS_COLUMNS, SCHEMAS, SOURCE_TABLES, TRANSACTIONS
from ledgerline.sources.csv import quarantine_rejected_lines
from ledgerline.sources.parquet import has_files, read_table, read_tables
from ledgerline.sources.sinks import outcome_report, write_table

# --- the same results as DuckDB statements -------------------------------------------

# Complete rows of each source and the ledger built from them.
LEDGER_CTE = """
t AS (SELECT * FROM txns WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
      AND transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IS NOT NULL),
a AS (SELECT * FROM accounts WHERE account_id IS NOT NULL AND customer_id IS NOT NULL
      AND account_type IS NOT NULL AND balance IS NOT NULL),
c AS (SELECT * FROM customers WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
      AND join_date IS NOT NULL),
ledger AS (
  SELECT c.customer_id, t.account_id, t.transaction_id,
         CAST(t.transaction_date AS TIMESTAMP) AS transaction_date, t.amount, t.transaction_type,
         strftime(t.transaction_date, '%Y-%m') AS year_month, a.account_type, a.balance,
         c.customer_name, CAST(c.join_date AS TIMESTAMP) AS join_date
  FROM t JOIN a ON t.account_id = a.account_id JOIN c ON a.customer_id = c.customer_id),
classified AS (
  SELECT *, CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END
         AS classification
  FROM ledger)
"""

LEDGER_ORDER = (
    "customer_id, account_id, transaction_id, transaction_date, amount, transaction_type, "
    "year_month, account_type, balance, customer_name, join_date"
)

BUILD_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

CLASSIFIED_DATA_SQL = f"WITH {LEDGER_CTE} SELECT * FROM classified"

# Deposits and withdrawals per {key} per month.
_MONTHLY_FLOWS_TEMPLATE = """
SELECT {key}, year_month,
  CAST(sum(CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_deposit,
  CAST(sum(CASE WHEN lower(transaction_type) = 'withdrawal' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS total_withdrawal
FROM ledger GROUP BY {key}, year_month"""

TOTAL_DEPOSITS_WITHDRAWALS_SQL = f"WITH {LEDGER_CTE}" + _MONTHLY_FLOWS_TEMPLATE.format(key="account_id")

MONTHLY_FLOWS_PER_CUSTOMER_SQL = f"WITH {LEDGER_CTE}" + _MONTHLY_FLOWS_TEMPLATE.format(key="customer_id")

MONTHLY_FLOWS_PER_ACCOUNT_TYPE_SQL = f"WITH {LEDGER_CTE}" + _MONTHLY_FLOWS_TEMPLATE.format(key="account_type")

# Each exact type with its rows, amount and kind under published and normalised matching.
TYPE_MAPPING_REVIEW_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_type, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
  CASE lower(transaction_type) WHEN 'deposit' THEN 'deposit' WHEN 'withdrawal' THEN 'withdrawal'
       ELSE 'other' END AS matched_as,
  CASE lower(trim(translate(transaction_type, '{FULL_WIDTH_LETTERS}', '{ASCII_LETTERS}')))
       WHEN 'deposit' THEN 'deposit' WHEN 'withdrawal' THEN 'withdrawal' ELSE 'other' END AS normalised_as
FROM ledger GROUP BY transaction_type"""

# Deposits and withdrawals per account per month, with types trimmed and full-width letters folded.
NORMALISED_TYPE_FLOWS_SQL = (
    f"WITH {LEDGER_CTE}, norm AS (SELECT * REPLACE (lower(trim(translate(transaction_type, "
    f"'{FULL_WIDTH_LETTERS}', '{ASCII_LETTERS}'))) AS transaction_type) FROM ledger)"
    + _MONTHLY_FLOWS_TEMPLATE.format(key="account_id").replace("FROM ledger", "FROM norm")
)

TOTAL_BALANCE_BY_ACCOUNT_TYPE_SQL = f"""WITH {LEDGER_CTE}
SELECT account_type, year_month, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM ledger GROUP BY account_type, year_month"""

NORMALISED_ACCOUNT_TYPE_BALANCES_SQL = f"""WITH {LEDGER_CTE}
SELECT lower(trim(account_type)) AS account_type, year_month, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM ledger GROUP BY 1, year_month"""

BALANCE_BY_ACCOUNT_TYPE_PER_ACCOUNT_SQL = f"""WITH {LEDGER_CTE}
SELECT account_type, year_month, CAST(sum(balance) AS DECIMAL(28,2)) AS total_balance
FROM (SELECT DISTINCT account_type, year_month, account_id, balance FROM ledger)
GROUP BY account_type, year_month"""

# Half-up rounding of the exact mean to six places, in integer arithmetic.
AVG_TRANSACTION_PER_CUSTOMER_SQL = f"""WITH {LEDGER_CTE}
SELECT customer_id,
  CAST(CAST(sign(sum(amount)) * ((2 * CAST(abs(sum(amount)) * 1000000 AS HUGEINT) + count(*))
       // (2 * count(*))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) AS avg_transaction_amount
FROM ledger GROUP BY customer_id"""

WEEKLY_AGGREGATES_SQL = f"""WITH {LEDGER_CTE}
SELECT classification, CAST(weekofyear(transaction_date) AS INTEGER) AS week_number,
       count(*) AS transaction_count
FROM classified GROUP BY 1, 2"""

WEEKLY_AGGREGATES_ISO_YEAR_SQL = f"""WITH {LEDGER_CTE}
SELECT classification, CAST(isoyear(transaction_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(transaction_date) AS INTEGER) AS week_number, count(*) AS transaction_count
FROM classified GROUP BY 1, 2, 3"""

CLASSIFICATION_COUNTS_PER_MONTH_SQL = f"""WITH {LEDGER_CTE}
SELECT classification, year_month, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM classified GROUP BY 1, 2"""

LARGEST_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY classification ORDER BY amount DESC, transaction_id,
         {LEDGER_ORDER}) AS rn FROM classified) WHERE rn = 1"""

LARGEST_TRANSACTION_PER_MONTH_SQL = f"""WITH {LEDGER_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY amount DESC, transaction_id,
         {LEDGER_ORDER}) AS rn FROM ledger) WHERE rn = 1"""

TOP_K_TRANSACTIONS_PER_CLASS_SQL = f"""WITH {LEDGER_CTE}
SELECT classification, CAST(rn AS INTEGER) AS rank, {LEDGER_ORDER} FROM (
  SELECT *, row_number() OVER (PARTITION BY classification ORDER BY amount DESC, transaction_id,
         {LEDGER_ORDER}) AS rn FROM classified) WHERE rn <= 10"""

TRANSACTIONS_BEFORE_JOIN_DATE_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger WHERE transaction_date < join_date"

UNRECOGNISED_TRANSACTION_TYPES_SQL = f"""WITH {LEDGER_CTE}
SELECT transaction_type, count(*) AS row_count FROM ledger
WHERE lower(transaction_type) NOT IN ('deposit', 'withdrawal') GROUP BY 1"""

COMPLETE_TRANSACTIONS_SQL = f"WITH {LEDGER_CTE} SELECT * FROM t"
COMPLETE_ACCOUNTS_SQL = f"WITH {LEDGER_CTE} SELECT * FROM a"
COMPLETE_CUSTOMERS_SQL = f"WITH {LEDGER_CTE} SELECT * FROM c"

JOIN_ACCOUNTS_SQL = f"""WITH {LEDGER_CTE}
SELECT t.account_id, t.transaction_id, t.transaction_date, t.amount, t.transaction_type,
       a.customer_id, a.account_type, a.balance
FROM t JOIN a ON t.account_id = a.account_id"""

JOIN_CUSTOMERS_SQL = f"""WITH {LEDGER_CTE}
SELECT c.customer_id, t.account_id, t.transaction_id, t.transaction_date, t.amount, t.transaction_type,
       a.account_type, a.balance, c.customer_name, c.join_date
FROM t JOIN a ON t.account_id = a.account_id JOIN c ON a.customer_id = c.customer_id"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {LEDGER_CTE}
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.account_id = t.account_id)"""

ACCOUNTS_WITHOUT_CUSTOMER_SQL = f"""WITH {LEDGER_CTE}
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.customer_id = a.customer_id)"""

DUPLICATE_ACCOUNT_KEYS_SQL = f"""WITH {LEDGER_CTE}
SELECT account_id, count(*) AS row_count,
       count(DISTINCT (account_id, customer_id, account_type, balance)) AS distinct_rows
FROM a GROUP BY account_id HAVING count(*) >= 2"""

DORMANT_ACCOUNTS_SQL = f"""WITH {LEDGER_CTE}
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.account_id = a.account_id)"""

CONFLICTING_TRANSACTION_VERSIONS_SQL = """
WITH v AS (
  SELECT transaction_id, count(*) AS versions FROM (
    SELECT DISTINCT transaction_id, account_id, transaction_date, amount, transaction_type
    FROM txns WHERE transaction_id IS NOT NULL)
  GROUP BY transaction_id HAVING count(*) > 1)
SELECT t.*, v.versions FROM txns t JOIN v ON t.transaction_id = v.transaction_id"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = f"""WITH {LEDGER_CTE}
SELECT customer_id, year_month, count(*) AS transaction_count, count(DISTINCT account_id) AS accounts,
  CAST(sum(CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE 0 END)
     - sum(CASE WHEN lower(transaction_type) = 'withdrawal' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS net_flow
FROM ledger GROUP BY customer_id, year_month"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, sum(n) AS row_count, count(*) AS distinct_rows FROM (
  SELECT transaction_id, account_id, transaction_date, amount, transaction_type, count(*) AS n
  FROM txns WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) >= 2"""

QUARANTINE_INCOMPLETE_TRANSACTIONS_SQL = """
SELECT *, list_filter([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                       CASE WHEN account_id IS NULL THEN 'account_id' END,
                       CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
                       CASE WHEN amount IS NULL THEN 'amount' END,
                       CASE WHEN transaction_type IS NULL THEN 'transaction_type' END], lambda x: x IS NOT NULL)
       AS null_columns
FROM txns WHERE transaction_id IS NULL OR account_id IS NULL OR transaction_date IS NULL
             OR amount IS NULL OR transaction_type IS NULL"""

DATES_TO_TIMESTAMPS_SQL = """
SELECT transaction_id, account_id, CAST(transaction_date AS TIMESTAMP) AS transaction_date, amount,
       transaction_type FROM txns"""

MONTH_BUCKET_SQL = "SELECT *, strftime(transaction_date, '%Y-%m') AS year_month FROM txns"

WEEK_BUCKET_SQL = "SELECT *, CAST(weekofyear(transaction_date) AS INTEGER) AS week_number FROM txns"

CLASSIFY_RAW_TRANSACTIONS_SQL = """
SELECT *, CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium' ELSE 'low' END
       AS classification FROM txns"""

TYPED_PARQUET_SCAN_SQL = "SELECT transaction_id, account_id, transaction_date, amount, transaction_type FROM txns"

ROW_LOSS_BY_STAGE_SQL = f"""WITH {LEDGER_CTE}
SELECT 'raw' AS stage, count(*) AS row_count FROM txns
UNION ALL SELECT 'complete', count(*) FROM t
UNION ALL SELECT 'with_account', count(*) FROM t JOIN a ON t.account_id = a.account_id
UNION ALL SELECT 'ledger', count(*) FROM ledger"""

LOAD_ALL_TABLES_SQL = """
SELECT 'transactions' AS table_name, count(*) AS row_count FROM txns
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'customers', count(*) FROM customers"""

CHECK_TABLES_SQL = f"""WITH {LEDGER_CTE}
SELECT 'transactions' AS table_name, CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END AS status FROM txns
UNION ALL SELECT 'accounts', CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END FROM accounts
UNION ALL SELECT 'customers', CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END FROM customers
UNION ALL SELECT 'ledger', CASE WHEN count(*) = 0 THEN 'empty' ELSE 'ok' END FROM ledger"""

CHECK_COLUMNS_SQL = """
SELECT column_name, true AS present FROM (VALUES ('account_id'), ('year_month'), ('transaction_type'),
  ('amount'), ('account_type'), ('customer_id'), ('balance')) v(column_name)"""

ANALYSIS_REPORTS_SQL = f"""WITH {LEDGER_CTE},
flows AS (SELECT account_id, year_month,
    sum(CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE 0 END) AS d,
    sum(CASE WHEN lower(transaction_type) = 'withdrawal' THEN amount ELSE 0 END) AS w
  FROM ledger GROUP BY 1, 2),
bal AS (SELECT account_type, year_month, sum(balance) AS b FROM ledger GROUP BY 1, 2),
av AS (SELECT customer_id,
    CAST(CAST(sign(sum(amount)) * ((2 * CAST(abs(sum(amount)) * 1000000 AS HUGEINT) + count(*))
         // (2 * count(*))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) AS m
  FROM ledger GROUP BY 1)
SELECT 'total_deposits_withdrawals' AS report, count(*) AS row_count,
       CAST(sum(d) + sum(w) AS DECIMAL(38,6)) AS control_total FROM flows
UNION ALL SELECT 'total_balance_by_account_type', count(*), CAST(sum(b) AS DECIMAL(38,6)) FROM bal
UNION ALL SELECT 'avg_transaction_per_customer', count(*), CAST(sum(m) AS DECIMAL(38,6)) FROM av"""

ENRICHMENT_REPORTS_SQL = f"""WITH {LEDGER_CTE},
weekly AS (SELECT classification, weekofyear(transaction_date) AS w, count(*) AS n FROM classified GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY classification ORDER BY amount DESC,
           transaction_id, {LEDGER_ORDER}) AS rn FROM classified) WHERE rn = 1)
SELECT 'classified_data' AS report, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38,2)) AS control_total
  FROM classified
UNION ALL SELECT 'weekly_aggregates', count(*), CAST(sum(n) AS DECIMAL(38,2)) FROM weekly
UNION ALL SELECT 'largest_transactions', count(*), CAST(sum(amount) AS DECIMAL(38,2)) FROM best"""

# Raw transaction lines that are malformed or hold fields the typed read nulls.  Commas inside
# double quotes (up to three per field) are protected before the line is split.
CSV_REJECTED_LINES_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(regexp_replace(regexp_replace(line,
             '"([^",]*),([^"]*)"', '"\1' || chr(1) || '\2"', 'g'),
             '"([^",]*),([^"]*)"', '"\1' || chr(1) || '\2"', 'g'),
             '"([^",]*),([^"]*)"', '"\1' || chr(1) || '\2"', 'g'), ',') AS parts
  FROM txn_lines WHERE line_no <> 1 AND line <> ''),
g AS (
  SELECT *, len(parts) AS n,
         regexp_replace(parts[3], '^"(.*)"$', '\1') AS d,
         regexp_replace(parts[4], '^"(.*)"$', '\1') AS amt
  FROM f),
h AS (
  SELECT file_name, line_no, line,
         list_filter([CASE WHEN n < 5 THEN 'short' END,
                      CASE WHEN n > 5 THEN 'extra' END,
                      CASE WHEN n >= 3 AND d <> '' AND NOT (regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                AND try_strptime(d, '%Y-%m-%d') IS NOT NULL)
                           THEN 'bad_transaction_date' END,
                      CASE WHEN n >= 4 AND amt <> '' AND NOT regexp_full_match(amt, '-?[0-9]{1,16}(\.[0-9]+)?')
                           THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS problems
  FROM g)
SELECT * FROM h WHERE len(problems) > 0"""


# Row count and control total of each of the six published reports.
SIX_REPORTS_BODY = f"""{LEDGER_CTE},
flows AS (SELECT account_id, year_month,
    sum(CASE WHEN lower(transaction_type) = 'deposit' THEN amount ELSE 0 END) AS d,
    sum(CASE WHEN lower(transaction_type) = 'withdrawal' THEN amount ELSE 0 END) AS w
  FROM ledger GROUP BY 1, 2),
bal AS (SELECT account_type, year_month, sum(balance) AS b FROM ledger GROUP BY 1, 2),
av AS (SELECT customer_id,
    CAST(CAST(sign(sum(amount)) * ((2 * CAST(abs(sum(amount)) * 1000000 AS HUGEINT) + count(*))
         // (2 * count(*))) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) AS m
  FROM ledger GROUP BY 1),
weekly AS (SELECT classification, weekofyear(transaction_date) AS wk, count(*) AS n FROM classified GROUP BY 1, 2),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY classification ORDER BY amount DESC,
           transaction_id, {LEDGER_ORDER}) AS rn FROM classified) WHERE rn = 1),
six AS (
SELECT 'classified_data' AS name, count(*) AS row_count, CAST(sum(amount) AS DECIMAL(38,6)) AS control_total
  FROM classified
UNION ALL SELECT 'weekly_aggregates', count(*), CAST(sum(n) AS DECIMAL(38,6)) FROM weekly
UNION ALL SELECT 'largest_transactions', count(*), CAST(sum(amount) AS DECIMAL(38,6)) FROM best
UNION ALL SELECT 'total_deposits_withdrawals', count(*), CAST(sum(d) + sum(w) AS DECIMAL(38,6)) FROM flows
UNION ALL SELECT 'total_balance_by_account_type', count(*), CAST(sum(b) AS DECIMAL(38,6)) FROM bal
UNION ALL SELECT 'avg_transaction_per_customer', count(*), CAST(sum(m) AS DECIMAL(38,6)) FROM av)
"""

_SIX_REPORTS = "WITH " + SIX_REPORTS_BODY

END_TO_END_RUN_SQL = _SIX_REPORTS + "SELECT name AS table_name, row_count, control_total FROM six"

EXPORT_REPORTS_SQL = _SIX_REPORTS + "SELECT name AS report, 'written' AS status, row_count FROM six"


# --- queries ------------------------------------------------------------------------


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised ledger of the folder's three tables (fails on a missing or empty input)."""
    return build_ledger(load_sources(spark, folder))


def classified(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its amount class."""
    return classify(ledger(spark, folder))


def typed_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The staged transactions read with the declared schema."""
    return load(spark, folder, "transactions")


def strict_parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The staged transactions, after checking the stored schema against the declared one."""
    return read_table(spark, source_paths(folder)["transactions"], TRANSACTIONS, strict=True)


def load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the three staged tables (fails on a missing location or no files)."""
    tables = read_tables(spark, source_paths(folder))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in tables.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Status ('ok', 'empty', 'missing') of the three inputs and the ledger built from them."""
    tables: dict[str, DataFrame | None] = {}
    for name, path in source_paths(folder).items():
        tables[name] = read_table(spark, path, SCHEMAS[name]) if has_files(spark, path) else None
    tables = {name: tables[name] for name in SOURCE_TABLES}
    if all(df is not None for df in tables.values()):
        # The ledger has rows if the count of its rows, made from counts per key, is positive.
        tables["ledger"] = joined_row_counts(*tables.values()).where("ledger > 0")
    return table_statuses(spark, tables, [*SOURCE_TABLES, "ledger"])


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the ledger has each column the analysis reports need."""
    return column_presence(spark, ledger(spark, folder), ANALYSIS_COLUMNS)


def complete_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions without a null in any column."""
    return complete_rows(load(spark, folder, "transactions"))


def complete_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without a null in any column."""
    return complete_rows(load(spark, folder, "accounts"))


def complete_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without a null in any column."""
    return complete_rows(load(spark, folder, "customers"))


def quarantine_incomplete_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that cleaning drops, with the names of their null columns, written as a table and read back."""
    path = f"{run_folder(spark)}/quarantine/transactions"
    write_table(incomplete_rows(load(spark, folder, "transactions")), path)
    return spark.read.parquet(path)


def dates_to_timestamps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with transaction_date as a timestamp at midnight, session time zone."""
    return dates_to_timestamps(load(spark, folder, "transactions"), TRANSACTIONS)


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their calendar month as ``yyyy-MM``."""
    return with_month(load(spark, folder, "transactions"))


def week_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions with their ISO week number."""
    return with_week(load(spark, folder, "transactions"))


def classify_raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Uncleaned transactions with their amount class (a missing amount is 'low')."""
    return classify(load(spark, folder, "transactions"))


def join_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Complete transactions paired with their complete account rows."""
    return complete_transactions(spark, folder).join(complete_accounts(spark, folder), "account_id")


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction-account pairs joined to their complete customers; dates stay dates.

    Joins accounts to customers first so the transactions are shuffled once.
    """
    owners = complete_accounts(spark, folder).join(complete_customers(spark, folder), "customer_id")
    rows = complete_transactions(spark, folder).join(owners, "account_id")
    return rows.select(
        "customer_id", "account_id", "transaction_id", "transaction_date", "amount", "transaction_type",
        "account_type", "balance", "customer_name", "join_date",
    )


def build_ledger_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger (see ``ledgerline.plans.ledger``)."""
    return ledger(spark, folder)


def classified_data(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: the ledger with amount classes."""
    return classified(spark, folder)


def total_deposits_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: deposits and withdrawals per account per month."""
    return account_flows(load_sources(spark, folder))


def monthly_flows_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per customer per month."""
    return monthly_flows(ledger(spark, folder), "customer_id")


def normalised_type_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per account per month, with types trimmed and full-width letters folded.

    Set beside total_deposits_withdrawals, it shows how much money the
    published report leaves out because of spacing and letter forms.
    """
    return account_flows(load_sources(spark, folder), normalise=True)


def type_mapping_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger transaction type with how the published and the normalised matching count it."""
    return type_mapping(ledger(spark, folder))


def monthly_flows_per_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits and withdrawals per account type per month."""
    return monthly_flows(ledger(spark, folder), "account_type")


def total_balance_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: balance per account type per month, once per ledger row."""
    return monthly_balances(ledger(spark, folder), grain="transaction")


def normalised_account_type_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per month per account type trimmed and lower-cased, once per ledger row."""
    return monthly_balances(ledger(spark, folder), grain="transaction", normalise=True)


def balance_by_account_type_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per account type per month, once per active (account, balance)."""
    return monthly_balances(ledger(spark, folder), grain="account")


def avg_transaction_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: mean transaction amount per customer."""
    return customer_averages(ledger(spark, folder))


def weekly_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: classified rows per class per ISO week number."""
    return weekly_counts(classified(spark, folder))


def weekly_aggregates_iso_year(spark: SparkSession, folder: str) -> DataFrame:
    """Classified rows per class per ISO year and week."""
    return weekly_counts(classified(spark, folder), with_year=True)


def classification_counts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Classified rows and summed amount per class per month."""
    return class_counts_per_month(classified(spark, folder))


def largest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Published report: the largest classified row of each class."""
    return top_per_group(classified(spark, folder), "classification")


def largest_transaction_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """The largest ledger row of each month."""
    return top_per_group(ledger(spark, folder), "year_month")


def top_k_transactions_per_class(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` largest classified rows of each class, ranked."""
    return top_k_per_group(classified(spark, folder), "classification", k)


def approx_distinct_accounts_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active accounts per month."""
    return approx_distinct_accounts(ledger(spark, folder))


def approx_amount_quantiles_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 amount per class."""
    return approx_amount_quantiles(classified(spark, folder))


def transactions_before_join_date(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows dated before the customer joined."""
    return before_join_date(ledger(spark, folder))


def unrecognised_transaction_types(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger types that count as neither deposit nor withdrawal."""
    return unrecognised_types(ledger(spark, folder))


def orphan_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Complete transactions without a complete account."""
    return orphan_transactions(load(spark, folder, "transactions"), load(spark, folder, "accounts"))


def accounts_without_customer_query(spark: SparkSession, folder: str) -> DataFrame:
    """Complete accounts without a complete customer."""
    return accounts_without_customer(load(spark, folder, "accounts"), load(spark, folder, "customers"))


def duplicate_account_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Account ids on several complete account rows."""
    return duplicate_account_keys(load(spark, folder, "accounts"))


def duplicate_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered more than once."""
    return duplicate_transactions(load(spark, folder, "transactions"))


def dormant_accounts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Complete accounts without any complete transaction."""
    return dormant_accounts(load(spark, folder, "transactions"), load(spark, folder, "accounts"))


def conflicting_transaction_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of transaction ids delivered with different contents."""
    return conflicting_versions(load(spark, folder, "transactions"))


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct accounts and net flow per customer per month."""
    return customer_activity(ledger(spark, folder))


def row_loss_by_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows at each stage of ledger building."""
    t = load_sources(spark, folder)
    return row_loss_by_stage(t["transactions"], t["accounts"], t["customers"])


def _delivered(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each report to its own folder under ``root``; the written tables."""
    run_concurrently([lambda n=name, df=df: write_table(df, f"{root}/{n}") for name, df in reports.items()])
    return {name: spark.read.parquet(f"{root}/{name}") for name in reports}


def analysis_reports_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three analysis reports; row count and control total of each, read back.

    The ledger is written first, so that the joins run once for all three.
    """
    root = run_folder(spark)
    rows = _delivered(spark, {"ledger": ledger(spark, folder)}, root)["ledger"]
    return summarise(_delivered(spark, analysis_reports(rows), root))


def enrichment_reports_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three enrichment reports; row count and control total of each, read back.

    Fails first when the ledger would be empty, decided from per-key counts
    rather than by running the joins.
    """
    tables = load_sources(spark, folder)
    require_tables(tables, SOURCE_TABLES)
    if ledger_is_empty(tables):
        raise TableCheckError("ledger", "empty")
    root = run_folder(spark)
    written = _delivered(spark, {"classified_data": classify(build_ledger(tables, check=False))}, root)
    return summarise({**written, **_delivered(spark, classified_reports(written["classified_data"]), root)}, scale=2)


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction lines that are malformed or hold unreadable fields, written as a table and read back."""
    path = f"{run_folder(spark)}/quarantine/transaction_lines"
    return quarantine_rejected_lines(spark, load_lines(spark, folder, "transaction_lines"), path)


def report_destinations(root: str) -> dict[str, str]:
    """One destination folder per published report under ``root``."""
    return {name: f"{root}/reports/{name}" for name in PUBLISHED_REPORTS}


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job over the folder's tables, writing under a fresh run folder.

    Returns table_name, row_count and control_total of each written report.
    """
    return run(spark, source_paths(folder), report_destinations(run_folder(spark)))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six reports to a fresh run folder, or skip them if empty; report, status and row count read back."""
    return outcome_report(spark, export(spark, load_sources(spark, folder), report_destinations(run_folder(spark))))
