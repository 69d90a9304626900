"""Exchange-rate lookups.

Two rules exist. The turnover rule takes, per currency and day, the rate row with the
latest start on or before the day and ignores its end date, so an expired rate carries on;
among rows with the same start the highest non-NULL rate wins, and a NULL latest rate does
not fall back to an earlier one. The opening-balance rule takes the row whose closed range
contains the seed date; a NULL end never matches.

Rates are a small table (currencies times publication days). The as-of lookup expands it
to one row per currency and day of the requested range, which turns the as-of join into
an equi-join on (currency_rk, on_date) against a size-checked broadcast side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.calendar import day_range
from saldo.functions.types import as_date, one_rate
from saldo.functions.validity import valid_closed


def rate_starts(rates: DataFrame) -> DataFrame:
    """One row per (currency_rk, rate_start) with the rate the turnover rule picks.

    `max` skips NULLs, so it yields the highest non-NULL rate, or NULL when all are NULL.
    """
    return rates.groupBy("currency_rk", F.col("data_actual_date").alias("rate_start")).agg(
        F.max("reduced_course").alias("reduced_course")
    )


def daily_rates(rates: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """(currency_rk, on_date, rate_start, reduced_course) for each day in [start, end] on or
    after the currency's first rate start. Days before it have no row."""
    start, end = as_date(start), as_date(end)
    by_start = Window.partitionBy("currency_rk").orderBy("rate_start")
    points = rate_starts(rates).withColumn("next_start", F.lead("rate_start").over(by_start))
    first = F.greatest(F.col("rate_start"), F.lit(start))
    last = F.least(F.coalesce(F.date_sub("next_start", 1), F.lit(end)), F.lit(end))
    return points.select(
        "currency_rk",
        F.explode(day_range(first, last)).alias("on_date"),
        "rate_start",
        "reduced_course",
    )


def rate_grid(rates: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every currency of the rate table on every day of [start, end], with its as-of rate.

    Columns: currency_rk, on_date, rate_start, reduced_course, effective_rate.
    """
    start, end = as_date(start), as_date(end)
    grid = (
        rates.select("currency_rk")
        .distinct()
        .select("currency_rk", F.explode(day_range(F.lit(start), F.lit(end))).alias("on_date"))
    )
    return grid.join(daily_rates(rates, start, end), ["currency_rk", "on_date"], "left").select(
        "currency_rk",
        "on_date",
        "rate_start",
        "reduced_course",
        F.coalesce("reduced_course", one_rate()).alias("effective_rate"),
    )


def seed_rates(rates: DataFrame, seed: dt.date | str) -> DataFrame:
    """Rate rows whose closed range contains the seed date, copied unchanged."""
    return rates.where(valid_closed(F.lit(as_date(seed)), F.col("data_actual_date"), F.col("data_actual_end_date")))
