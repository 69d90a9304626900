"""Exact decimal arithmetic for money.

Spark widens decimal products and may drop scale when a result would exceed 38 digits.
MONEY (23,8) times RATE (14,8) is exactly DECIMAL(38,16), so converting a stored amount is
exact and the final cast rounds once, half away from zero. Under ANSI mode the cast
raises on overflow instead of yielding NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from saldo.functions.types import MONEY, RATE, one_rate


def to_money(amount: Column) -> Column:
    """Round once to 8 places; fail when more than 15 integer digits remain.

    Under ANSI mode the cast itself raises; without it the cast yields NULL, which is
    turned into an error here so that an overflow never passes as a missing value.
    """
    money = amount.cast(MONEY)
    return F.when(amount.isNotNull() & money.isNull(), F.raise_error(F.lit("amount does not fit DECIMAL(23,8)"))).otherwise(money)


def to_base(amount: Column, rate: Column) -> Column:
    """amount (MONEY) in roubles at rate, where a missing rate counts as 1."""
    return to_money(to_money(amount) * F.coalesce(rate, one_rate()))


def wide_times_rate(amount: Column, rate: Column, result: DataType = DecimalType(38, 8)) -> Column:
    """amount of up to 23 integer digits and scale 8, times a RATE, rounded once to 8 places.

    A direct product would exceed 38 digits and lose scale, so the amount is split into
    its integer part and its fraction. Both parts carry the amount's sign, so rounding
    the fraction's product alone equals rounding the whole product.
    """
    r = F.coalesce(rate, one_rate()).cast(RATE)
    fraction = (amount % F.lit(1)).cast(DecimalType(9, 8))
    whole = (amount - fraction).cast(DecimalType(23, 0))
    return ((whole * r).cast(DecimalType(37, 8)) + (fraction * r).cast(DecimalType(17, 8))).cast(result)
