"""A versioned account table kept current from daily full extracts.

An extract lists every account that exists on its day. Accounts whose attributes changed get
a new version, and versions of changed or missing accounts are closed. A version is stored
under its last day, which is 9999-12-31 while it is open, so an extract rewrites only the open
versions and those that end just before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.functions.types import OPEN_END, VERSION_TABLE, as_date
from saldo.operators.checks import require_unique, rows_per_date
from saldo.sources.marts import Marts
from saldo.sources.schemas import ACCOUNT_VERSIONS
from saldo.sources.workspace import stage

ATTRIBUTES = ["account_number", "char_type", "currency_rk", "currency_code"]


def merge_extracts(before: DataFrame, extracts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The versions that hold on the day before `first` or begin by `last`.

    before: versions valid on the day before `first`. extracts: on_date, account_rk and the
    attributes, for every day from `first` to `last`. A version is a longest run of days with
    the same attributes; nulls equal nulls. All days are merged in one pass per account.
    """
    eve = F.lit(first - dt.timedelta(days=1))
    known = before.select(eve.alias("on_date"), "account_rk", "data_actual_date", *ATTRIBUTES)
    days = known.unionByName(extracts.select("on_date", "account_rk", F.col("on_date").alias("data_actual_date"), *ATTRIBUTES))
    by_day, values = Window.partitionBy("account_rk").orderBy("on_date"), F.struct(*ATTRIBUTES)
    follows = (F.lag("on_date").over(by_day) == F.date_sub("on_date", 1)) & F.lag(values).over(by_day).eqNullSafe(values)
    runs = days.withColumn("begins", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("run", F.sum("begins").over(by_day))
    versions = runs.groupBy("account_rk", "run").agg(
        F.max("on_date").alias("on_date"), F.min("data_actual_date").alias("data_actual_date"), F.first(values).alias("values")
    )
    end = F.when(F.col("on_date") == F.lit(last), F.lit(OPEN_END)).otherwise(F.col("on_date"))
    return versions.select(end.alias("on_date"), "account_rk", "data_actual_date", "values.*")


class AccountVersions:
    """The stored version table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.marts = Marts(spark, root, {VERSION_TABLE: ACCOUNT_VERSIONS})
        self.marts.ensure()

    def read(self) -> DataFrame:
        """All versions, with both their days."""
        rows = self.marts.read(VERSION_TABLE).withColumnRenamed("on_date", "data_actual_end_date")
        return rows.select("account_rk", "data_actual_date", "data_actual_end_date", *ATTRIBUTES)

    def apply(self, extracts: DataFrame, first: dt.date | str, last: dt.date | str | None = None) -> None:
        """Bring the table from the day before `first` to `last` (one day by default).

        extracts holds one row per account and day. Days have to follow one another. The
        latest ones may be applied again: they replace what they led to before, so an equal
        extract changes nothing. A repeated account in an extract fails before any write.
        """
        first, last = as_date(first), as_date(first if last is None else last)
        eve = first - dt.timedelta(days=1)
        extracts = extracts.where(F.col("on_date").between(F.lit(first), F.lit(last)))
        require_unique(extracts, ["on_date", "account_rk"], VERSION_TABLE)
        # Versions that ended earlier are neither read nor written.
        before = self.marts.read(VERSION_TABLE, eve, OPEN_END).where(F.col("data_actual_date") <= F.lit(eve))
        versions = stage(merge_extracts(before, extracts, first, last))
        ends = [eve + dt.timedelta(days=i) for i in range((last - eve).days)]
        self.marts.replace_dates(VERSION_TABLE, versions, rows_per_date(versions, [*ends, OPEN_END]))
