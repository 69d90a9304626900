"""Declared schemas of the source tables, the marts and the load log.

Sources are always read with these schemas, never inferred: a file whose columns cannot
be read as the declared types fails the read instead of producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from saldo.functions.types import MONEY, RATE


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, nullable) for name, kind, nullable in fields])


POSTINGS = _schema(
    ("oper_date", DateType(), True),
    ("credit_account_rk", LongType(), True),
    ("debet_account_rk", LongType(), True),
    ("credit_amount", MONEY, True),
    ("debet_amount", MONEY, True),
)

ACCOUNTS = _schema(
    ("account_rk", LongType(), True),
    ("account_number", StringType(), True),
    ("char_type", StringType(), True),
    ("currency_rk", LongType(), True),
    ("currency_code", StringType(), True),
    ("data_actual_date", DateType(), True),
    ("data_actual_end_date", DateType(), True),
)

RATES = _schema(
    ("currency_rk", LongType(), True),
    ("reduced_course", RATE, True),
    ("data_actual_date", DateType(), True),
    ("data_actual_end_date", DateType(), True),
    ("code_iso_num", StringType(), True),
)

SNAPSHOT = _schema(
    ("on_date", DateType(), True),
    ("account_rk", LongType(), True),
    ("currency_rk", LongType(), True),
    ("balance_out", MONEY, True),
)

CURRENCIES = _schema(
    ("currency_rk", LongType(), True),
    ("data_actual_date", DateType(), True),
    ("data_actual_end_date", DateType(), True),
    ("currency_code", StringType(), True),
    ("code_iso_char", StringType(), True),
)

LEDGER_ACCOUNTS = _schema(
    ("ledger_account", StringType(), True),
    ("ledger_account_name", StringType(), True),
    ("characteristic", StringType(), True),
    ("chapter", StringType(), True),
    ("section_number", LongType(), True),
    ("start_date", DateType(), True),
    ("end_date", DateType(), True),
)

LOAD_LOG = _schema(
    ("id", LongType(), True),
    ("table_name", StringType(), True),
    ("start_time", TimestampNTZType(), True),
    ("end_time", TimestampNTZType(), True),
    ("status", StringType(), True),
    ("on_date", DateType(), True),
    ("rows_loaded", LongType(), True),
    ("error_message", StringType(), True),
)

TURNOVER = _schema(
    ("on_date", DateType(), False),
    ("account_rk", LongType(), False),
    ("credit_amount", MONEY, True),
    ("credit_amount_rub", MONEY, True),
    ("debet_amount", MONEY, True),
    ("debet_amount_rub", MONEY, True),
)

BALANCE = _schema(
    ("on_date", DateType(), False),
    ("account_rk", LongType(), False),
    ("balance_out", MONEY, True),
    ("balance_out_rub", MONEY, True),
)

# One sketch per date of the accounts that its postings name.
SKETCHES = _schema(("on_date", DateType(), False), ("sketch", BinaryType(), True))

# Versions of accounts built from extracts; `on_date` is the last day of a version.
ACCOUNT_VERSIONS = _schema(
    ("on_date", DateType(), False),
    ("account_rk", LongType(), False),
    ("data_actual_date", DateType(), False),
    ("account_number", StringType(), True),
    ("char_type", StringType(), True),
    ("currency_rk", LongType(), True),
    ("currency_code", StringType(), True),
)

# Which version of a mart holds a date's rows, and how many.
COMMITS = _schema(
    ("on_date", DateType(), True),
    ("version", StringType(), True),
    ("n_rows", LongType(), True),
)

# Source tables by file name.
SOURCES = {
    "ft_posting_f": POSTINGS,
    "md_account_d": ACCOUNTS,
    "md_exchange_rate_d": RATES,
    "ft_balance_f": SNAPSHOT,
    "md_currency_d": CURRENCIES,
    "md_ledger_account_s": LEDGER_ACCOUNTS,
    "load_log": LOAD_LOG,
}


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
