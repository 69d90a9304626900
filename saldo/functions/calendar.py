"""Calendar helpers: date spines and day ranges as columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.types import as_date


def calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "on_date") -> DataFrame:
    """Every calendar day from start to end inclusive; a reversed range gives no rows."""
    start, end = as_date(start), as_date(end)
    days = (end - start).days + 1
    return spark.range(0, max(days, 0)).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def day_range(first: Column, last: Column) -> Column:
    """Array of the days from first to last inclusive; empty when first is after last.

    `sequence` would count down for a reversed range, so it is guarded.
    """
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def month_start(day: Column) -> Column:
    return F.trunc(day, "month").cast("date")
