"""Point-in-time lookups on the versioned account table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.calendar import day_range
from saldo.functions.types import as_date
from saldo.functions.validity import valid_on


def versions_on(accounts: DataFrame, day: dt.date | str, open_ended: bool) -> DataFrame:
    """Account versions valid on day, both ends inclusive, nothing deduplicated."""
    return accounts.where(
        valid_on(F.lit(as_date(day)), F.col("data_actual_date"), F.col("data_actual_end_date"), open_ended)
    )


def account_days(accounts: DataFrame, start: dt.date | str, end: dt.date | str, *columns: str) -> DataFrame:
    """Every (on_date, account version) the balance mart must hold for [start, end].

    Versions with a NULL end give nothing. Overlapping versions repeat a pair.
    Columns: on_date, account_rk, char_type, currency_rk, and those named in `columns`.
    """
    start, end = as_date(start), as_date(end)
    first = F.greatest(F.col("data_actual_date"), F.lit(start))
    last = F.least(F.col("data_actual_end_date"), F.lit(end))
    return accounts.where(F.col("data_actual_end_date").isNotNull() & (first <= last)).select(
        F.explode(day_range(first, last)).alias("on_date"), "account_rk", "char_type", "currency_rk", *columns
    )


def with_version(
    facts: DataFrame,
    accounts: DataFrame,
    columns: list[str],
    open_ended: bool,
    date_col: str = "on_date",
    how: str = "left",
) -> DataFrame:
    """Attach `columns` of the account version valid on each fact's date.

    The join keeps the equality key on account_rk so it is a shuffle (or broadcast) equi-join
    with the range test as a residual condition. Overlapping versions repeat a fact.
    """
    v = accounts.select(
        F.col("account_rk").alias("_v_account"),
        F.col("data_actual_date").alias("_v_start"),
        F.col("data_actual_end_date").alias("_v_end"),
        *[F.col(c).alias(f"_v_{c}") for c in columns],
    )
    cond = (facts["account_rk"] == v["_v_account"]) & valid_on(
        facts[date_col], v["_v_start"], v["_v_end"], open_ended
    )
    joined = facts.join(v, cond, how)
    return joined.select(*facts.columns, *[F.col(f"_v_{c}").alias(c) for c in columns])


def overlapping_versions(accounts: DataFrame) -> DataFrame:
    """Versions whose validity range shares a day with another version of the account.

    A version overlaps another exactly when an earlier version (by start) is still valid
    at its start, or the next version starts on or before its end. Both are window passes,
    linear in the number of versions. A NULL end means no end.
    """
    far = F.lit(dt.date(9999, 12, 31))
    order = Window.partitionBy("account_rk").orderBy("data_actual_date", "_id")
    end = F.coalesce(F.col("data_actual_end_date"), far)
    tagged = accounts.withColumn("_id", F.monotonically_increasing_id())
    marked = tagged.select(
        "*",
        F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_open_before"),
        F.lead("data_actual_date").over(order).alias("_next_start"),
    )
    hit = (F.col("_open_before") >= F.col("data_actual_date")) | (F.col("_next_start") <= end)
    return marked.where(hit).drop("_open_before", "_next_start")
