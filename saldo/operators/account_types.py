"""What an account's number and the chart of ledger accounts say about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.balance import is_known
from saldo.operators.bounded import broadcast_if_small

# Codes in a chart of ledger accounts; they have five digits.
CHART_ROWS = 100_000


def ledger_code(account_number: Column) -> Column:
    """The ledger account that an account number opens with, white space around it aside."""
    return F.substring(F.regexp_replace(account_number, r"^\s+|\s+$", ""), 1, 5)


def repair_types(accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Account versions in which a type that is neither asset nor liability is replaced by the
    characteristic of the version's ledger account. Other types stay, and so does an unusable
    one without such a ledger account."""
    codes = broadcast_if_small(chart.select(F.col("ledger_account").alias("_code"), "characteristic"), CHART_ROWS)
    joined = accounts.join(codes, ledger_code(F.col("account_number")) == F.col("_code"), "left")
    repaired = F.when(is_known(F.col("char_type")), F.col("char_type")).otherwise(F.coalesce("characteristic", "char_type"))
    return joined.select(*[repaired.alias(c) if c == "char_type" else F.col(c) for c in accounts.columns])
