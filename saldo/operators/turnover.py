"""Turnover: credit and debit totals per account and day, in currency and roubles.

Each posting row carries a credit leg and a debit leg with their own amounts. The postings
are scanned once and unpivoted to one row per leg; a single aggregate then sums both sides
per (on_date, account_rk). The aggregate combines map-side, so a hot account (a transit
account on a tenth of all rows) adds only one partial row per task and day to the shuffle.
Only the aggregated account-days meet the account versions and the rates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import to_base, to_money
from saldo.functions.types import RATE, as_date, one_rate, zero_money
from saldo.operators.bounded import broadcast_if_small
from saldo.operators.rates import daily_rates
from saldo.operators.versions import with_version


def postings_between(postings: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Postings dated in [start, end]; the bare-column comparison is pushed to the scan."""
    return postings.where(F.col("oper_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per leg: on_date, side ('C' or 'D'), account_rk, amount. NULLs are kept."""
    legs = F.array(
        F.struct(F.lit("C").alias("side"), F.col("credit_account_rk").alias("account_rk"), F.col("credit_amount").alias("amount")),
        F.struct(F.lit("D").alias("side"), F.col("debet_account_rk").alias("account_rk"), F.col("debet_amount").alias("amount")),
    )
    return postings.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def side_totals(postings: DataFrame, side: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Sum and row count of one side per (on_date, account) over [start, end].

    side is 'credit' or 'debet'. The sum skips NULL amounts and is NULL when all are NULL.
    """
    account, amount = f"{side}_account_rk", f"{side}_amount"
    return (
        postings_between(postings, start, end)
        .where(F.col(account).isNotNull())
        .groupBy(F.col("oper_date").alias("on_date"), F.col(account).alias("account_rk"))
        .agg(F.sum(amount).alias(amount), F.count(F.lit(1)).alias("n_postings"))
    )


def moved() -> Column:
    """Whether an account-day has turnover: one of its two totals is not zero."""
    return (F.col("credit_amount") != 0) | (F.col("debet_amount") != 0)


def account_totals(postings: DataFrame, start: dt.date | str, end: dt.date | str, keep_zero: bool = False) -> DataFrame:
    """Both sides per (on_date, account_rk) in one aggregate, rounded to MONEY.

    Accounts named only by NULL-account legs get no row; a missing side becomes 0;
    account-days whose two totals are both zero are dropped unless keep_zero.
    """
    legs = posting_legs(postings_between(postings, start, end)).where(F.col("account_rk").isNotNull())
    sums = legs.groupBy("on_date", "account_rk").agg(
        F.sum(F.when(F.col("side") == "C", F.col("amount"))).alias("credit_sum"),
        F.sum(F.when(F.col("side") == "D", F.col("amount"))).alias("debet_sum"),
    )
    totals = sums.select(
        "on_date",
        "account_rk",
        to_money(F.coalesce("credit_sum", zero_money())).alias("credit_amount"),
        to_money(F.coalesce("debet_sum", zero_money())).alias("debet_amount"),
    )
    return totals if keep_zero else totals.where(moved())


def with_turnover_rate(facts: DataFrame, accounts: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Attach currency_rk (open-ended version valid on on_date) and the as-of rate."""
    with_currency = with_version(facts, accounts, ["currency_rk"], open_ended=True)
    day_rates = broadcast_if_small(
        daily_rates(rates, start, end).select("currency_rk", "on_date", F.col("reduced_course").alias("rate"))
    )
    return with_currency.join(day_rates, ["currency_rk", "on_date"], "left")


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | str,
    end: dt.date | str | None = None,
    keep_currency: bool = False,
    keep_zero: bool = False,
) -> DataFrame:
    """Turnover mart rows for every date in [start, end] (end defaults to start).

    Totals are summed first and converted second: each rouble column is the total times
    the rate of the account's own currency, rounded once to 8 places. An account without a
    valid version, a currency without a rate row, or a NULL rate converts at 1.
    keep_currency adds the currency_rk used (NULL without a valid version); keep_zero keeps
    account-days with postings but without turnover, which the mart leaves out.
    """
    end = start if end is None else end
    totals = account_totals(postings, start, end, keep_zero)
    priced = with_turnover_rate(totals, accounts, rates, start, end)
    return priced.select(
        "on_date",
        "account_rk",
        "credit_amount",
        to_base(F.col("credit_amount"), F.col("rate")).alias("credit_amount_rub"),
        "debet_amount",
        to_base(F.col("debet_amount"), F.col("rate")).alias("debet_amount_rub"),
        *(["currency_rk"] if keep_currency else []),
    )


def priced_legs(postings: DataFrame, accounts: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Every leg of [start, end] with its account's currency and turnover rate.

    Columns: on_date, side, account_rk, amount, currency_rk, rate (1 when absent or NULL),
    amount_rub. The currency and rate are resolved once per account-day and joined back
    to the legs in one pass; adaptive execution splits the legs of a hot account-day over
    several tasks, however many such accounts there are.
    """
    legs = posting_legs(postings_between(postings, start, end))
    named = legs.where(F.col("account_rk").isNotNull())
    days = named.select("on_date", "account_rk").distinct()
    lookup = with_turnover_rate(days, accounts, rates, start, end).select(
        "on_date", "account_rk", "currency_rk", "rate"
    )
    priced = named.join(lookup, ["on_date", "account_rk"], "left").unionByName(
        legs.where(F.col("account_rk").isNull()).select(
            "*", F.lit(None).cast("bigint").alias("currency_rk"), F.lit(None).cast(RATE).alias("rate")
        )
    )
    rate = F.coalesce(F.col("rate"), one_rate())
    return priced.select(
        "on_date", "side", "account_rk", "amount", "currency_rk", rate.alias("rate"), to_base(F.col("amount"), rate).alias("amount_rub")
    )


def posting_accounts(postings: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Distinct (on_date, account_rk) named on either leg; NULL accounts give no row."""
    legs = posting_legs(postings_between(postings, start, end))
    return legs.where(F.col("account_rk").isNotNull()).select("on_date", "account_rk").distinct()
