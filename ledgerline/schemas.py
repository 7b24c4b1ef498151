"""Declared schemas of the three source tables and the ledger's column order.

Schemas are applied on read and never inferred.  Every column is nullable:
the sources declare no keys, and cleaning decides what a usable row is.
"""

from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

MONEY = DecimalType(18, 2)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", StringType(), True),
        StructField("account_id", StringType(), True),
        StructField("transaction_date", DateType(), True),
        StructField("amount", MONEY, True),
        StructField("transaction_type", StringType(), True),
    ]
)

ACCOUNTS = StructType(
    [
        StructField("account_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("account_type", StringType(), True),
        StructField("balance", MONEY, True),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", StringType(), True),
        StructField("customer_name", StringType(), True),
        StructField("join_date", DateType(), True),
    ]
)

# How an account looked from ``valid_from`` until its next version.
ACCOUNT_VERSIONS = StructType(
    [
        StructField("account_id", StringType(), True),
        StructField("valid_from", DateType(), True),
        StructField("customer_id", StringType(), True),
        StructField("account_type", StringType(), True),
        StructField("balance", MONEY, True),
    ]
)

# Logical table name -> declared schema.  The names are the keys every
# composite takes its inputs under.
SCHEMAS = {"transactions": TRANSACTIONS, "accounts": ACCOUNTS, "customers": CUSTOMERS}

SOURCE_TABLES = ("transactions", "accounts", "customers")

# Column order of the denormalised ledger: the join keys first, as an
# equi-join on a shared column name lays them out, then the transaction,
# account and customer columns.
LEDGER_COLUMNS = [
    "customer_id",
    "account_id",
    "transaction_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "year_month",
    "account_type",
    "balance",
    "customer_name",
    "join_date",
]

# Columns the analysis reports read from the ledger.
ANALYSIS_COLUMNS = [
    "account_id",
    "year_month",
    "transaction_type",
    "amount",
    "account_type",
    "customer_id",
    "balance",
]


def date_columns(schema: StructType) -> list[str]:
    """Names of the columns a schema declares as dates."""
    return [f.name for f in schema.fields if isinstance(f.dataType, DateType)]
