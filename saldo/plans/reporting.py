"""Balances as they were reported at month ends, beside a balance mart that late postings change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.types import BALANCE_MART, REPORTED_MART, as_date
from saldo.operators.checks import rows_per_date
from saldo.plans.loads import Warehouse
from saldo.sources.marts import MART_KEYS, Marts
from saldo.sources.schemas import BALANCE


class ReportedBalances:
    """What the balance mart held when each month end was reported. A reported date is never
    written again."""

    def __init__(self, spark: SparkSession, root: str):
        self.marts = Marts(spark, root, {REPORTED_MART: BALANCE})
        self.marts.ensure()

    def read(self) -> DataFrame:
        return self.marts.read(REPORTED_MART)

    def report(self, wh: Warehouse, day: dt.date | str) -> int:
        """Keep the balance mart's rows of `day` as reported; returns how many there are."""
        day = as_date(day)
        if not self.marts.read(REPORTED_MART, day, day).isEmpty():
            raise ValueError(f"the balances of {day} are reported already")
        rows = wh.marts.read(BALANCE_MART, day, day)
        counts = rows_per_date(rows, [day])
        self.marts.replace_dates(REPORTED_MART, rows, counts)
        return counts[day]


def earliest_change(postings: DataFrame, start: dt.date | str, after: dt.date | str, by: dt.date | str | None = None) -> dt.date | None:
    """The earliest date from `start` on of the postings that arrived later than `after`, and no
    later than `by`: marts loaded on `after` are stale from it on. None without such postings.

    postings: the posting columns and `arrived_on`.
    """
    new = postings.where((F.col("oper_date") >= F.lit(as_date(start))) & (F.col("arrived_on") > F.lit(as_date(after))))
    new = new if by is None else new.where(F.col("arrived_on") <= F.lit(as_date(by)))
    return new.agg(F.min("oper_date").alias("day")).collect()[0]["day"]


def late_postings(postings: DataFrame, start: dt.date | str, month_ends: list[dt.date]) -> DataFrame:
    """(on_date, account_rk, n_late): postings dated from `start` to a month end that arrived
    after it and name the account. A posting within one account counts once.

    postings: the posting columns and `arrived_on`. Postings are read once for all month ends.
    """
    ends = F.array(*[F.lit(day) for day in month_ends])
    late = F.filter(ends, lambda day: (F.col("oper_date") <= day) & (F.col("arrived_on") > day))
    legs = postings.where(F.col("oper_date") >= F.lit(as_date(start))).select(
        F.explode(late).alias("on_date"), F.array_distinct(F.array("credit_account_rk", "debet_account_rk")).alias("accounts")
    )
    named = legs.select("on_date", F.explode("accounts").alias("account_rk")).where("account_rk is not null")
    return named.groupBy(*MART_KEYS).agg(F.count(F.lit(1)).alias("n_late"))


def restated_balances(reported: DataFrame, current: DataFrame, late: DataFrame) -> DataFrame:
    """Reported balances that now differ, in currency or in roubles; nulls equal nulls.

    A row that stands on one side only differs if the other side's balances are not null.
    """

    def named(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(*MART_KEYS, F.col("balance_out").alias(f"{prefix}_balance"), F.col("balance_out_rub").alias(f"{prefix}_balance_rub"))

    both = named(reported, "reported").join(named(current, "current"), MART_KEYS, "full")
    same = F.col("reported_balance").eqNullSafe(F.col("current_balance")) & F.col("reported_balance_rub").eqNullSafe(F.col("current_balance_rub"))
    return both.where(~same).join(late, MART_KEYS, "left").withColumn("n_late", F.coalesce("n_late", F.lit(0)))
