"""Column types and fixed values of the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Stored money: amounts, turnovers and balances.
MONEY = DecimalType(23, 8)
# Roubles per unit of currency. Its product with MONEY is an exact DECIMAL(38,16).
RATE = DecimalType(14, 8)
# Result type of SUM over MONEY.
MONEY_SUM = DecimalType(33, 8)

# Account types, compared exactly: Cyrillic capital letters A (asset) and Pe (liability).
ASSET = "\u0410"
LIABILITY = "\u041f"

# Numeric code of the base currency, the rouble.
ROUBLE = 643

# Mart and log table names.
TURNOVER_MART = "dm_account_turnover_f"
BALANCE_MART = "dm_account_balance_f"
SKETCH_MART = "dm_account_sketch_f"
REPORTED_MART = "dm_balance_reported_f"
VERSION_TABLE = "dm_account_version_d"
LOAD_LOG = "load_log"

# Run statuses written to the load log.
STARTED = "started"
COMPLETED = "completed"
ERROR = "error"

# Open end of a validity range when a missing end means "still valid".
OPEN_END = dt.date(9999, 12, 31)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: dt.date | str) -> Column:
    return F.lit(as_date(value))


def one_rate() -> Column:
    """The default rate, typed so that products keep scale 16."""
    return F.lit(1).cast(RATE)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)
