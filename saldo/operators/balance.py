"""Closing balances: the opening seed, and the daily roll in one pass over a date range.

The day-by-day rule is: balance(D) = balance(D-1) + signed turnover(D), where a missing or
NULL previous balance counts as 0, assets add debit minus credit, liabilities add credit
minus debit, and any other type yields NULL (so the next day restarts from 0).

`roll_balances` computes every day of a range at once. Account versions, turnover and
stored balances are each shuffled once by account_rk; the rest happens where they lie:

1. the turnover of an account becomes one list, and meets the account's versions before
   these are expanded to days; each day then takes its own entry from the list;
2. an account window ordered by day marks run starts: a row whose predecessor is not the
   previous calendar day, or has an unknown type;
3. the running sum of the day's addend minus its value just before the run start is the
   balance. Every addend has scale 8, so the result is exact.

Lists and window partitions hold one row per day, so busy accounts do not skew the work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.money import to_base, to_money
from saldo.functions.types import ASSET, LIABILITY, MONEY, as_date, zero_money
from saldo.operators.bounded import broadcast_if_small
from saldo.operators.rates import seed_rates
from saldo.operators.versions import account_days

_AMOUNTS = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
_REPEATED = "repeated previous balance or turnover row for one account and day"


def opening_balance(snapshot: DataFrame, rates: DataFrame, seed: dt.date | str) -> DataFrame:
    """Every snapshot row, at its own on_date, valued at the seed date's rate.

    The rate comes from the row whose closed range contains the seed date; none, or a NULL
    rate, converts at 1. A NULL balance stays NULL. Several matching rate rows for a
    currency repeat the row, which the load's key check rejects.
    """
    seed_rate = broadcast_if_small(
        seed_rates(rates, seed).select("currency_rk", F.col("reduced_course").alias("rate"))
    )
    joined = snapshot.join(seed_rate, "currency_rk", "left")
    return joined.select(
        "on_date",
        "account_rk",
        to_money(F.col("balance_out")).alias("balance_out"),
        to_base(F.col("balance_out"), F.col("rate")).alias("balance_out_rub"),
    )


def signed(char_type: Column, debit: Column, credit: Column) -> Column:
    """Asset: debit - credit. Liability: credit - debit. Other types, NULL included: NULL.

    `when` keeps scale 8; multiplying by an integer sign would not.
    """
    return F.when(char_type == ASSET, debit - credit).when(char_type == LIABILITY, credit - debit)


def is_known(char_type: Column) -> Column:
    return F.coalesce((char_type == ASSET) | (char_type == LIABILITY), F.lit(False))


def _moves(turnover: DataFrame, detail: bool) -> DataFrame:
    """One row per account: its turnover as the list `_moves`, the days of the list in the
    same order, and whether a day repeats. With detail, entries keep the four columns."""
    entry = F.struct(
        "on_date",
        (F.coalesce("debet_amount", zero_money()) - F.coalesce("credit_amount", zero_money())).alias("net"),
        (F.coalesce("debet_amount_rub", zero_money()) - F.coalesce("credit_amount_rub", zero_money())).alias("net_rub"),
        *(_AMOUNTS if detail else []),
    )
    lists = turnover.select("account_rk", entry.alias("_move")).repartition("account_rk").groupBy("account_rk").agg(F.collect_list("_move").alias("_moves"))
    days = F.col("_moves.on_date")
    return lists.select("account_rk", "_moves", days.alias("_days"), (F.size(F.array_distinct(days)) < F.size(days)).alias("_repeats"))


def roll_balances(
    accounts: DataFrame,
    turnover: DataFrame,
    previous: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    spine_columns: tuple[str, ...] = (),
    detail: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Closing balances for every account version and day of [start, end].

    accounts: account versions with a char_type and the spine_columns to carry.
    turnover: on_date, account_rk and the four turnover columns; missing rows count as 0.
    previous: on_date, account_rk, balance_out, balance_out_rub, stored for the day
      before each account's first day; a missing or NULL value counts as 0.
    spread: keep all shuffle partitions. Adaptive execution merges them by the size of the
      versions; where little turnover comes with them, one task would get every day.
    Output: on_date, account_rk, balance_out, balance_out_rub and the spine_columns. With
    detail, also `opening` (balance_out of the previous calendar day, NULL when that row is
    missing or NULL) and the day's four turnover columns (0 when absent).

    A repeated stored balance or turnover row has no single meaning; the roll fails instead
    of picking one. Loads never pass such rows: they check keys before storing them.
    """
    extra = [c for c in spine_columns if c != "char_type"]
    partitions = [int(accounts.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if spread else []
    versions = accounts.repartition(*partitions, "account_rk").join(_moves(turnover, detail), "account_rk", "left")
    days = account_days(versions, start, end, "_moves", "_days", "_repeats")

    again = F.col("_repeats") & (F.size(F.array_remove("_days", F.col("on_date"))) < F.size("_days") - 1)
    move = F.get("_moves", (F.array_position("_days", F.col("on_date")) - 1).cast("int"))
    moved = days.select("*", F.when(again, F.raise_error(F.lit(_REPEATED))).otherwise(move).alias("_move"))
    known = is_known(F.col("char_type"))

    def signed_net(name: str) -> Column:
        net = F.coalesce(F.col("_move")[name], zero_money())
        return F.when(F.col("char_type") == ASSET, net).when(known, -net).otherwise(zero_money())

    # A stored balance is a row of the day before: it comes first in its account's window.
    # All parts are hash-partitioned by account_rk, and their union stays so.
    rows = moved.select(
        "account_rk",
        "on_date",
        "char_type",
        *extra,
        *([F.coalesce(F.col("_move")[c], zero_money()).alias(c) for c in _AMOUNTS] if detail else []),
        known.alias("_known"),
        signed_net("net").alias("_add"),
        signed_net("net_rub").alias("_add_rub"),
    ).unionByName(
        previous.repartition("account_rk").select(
            "account_rk", "on_date", F.struct("on_date", "balance_out", "balance_out_rub").alias("_stored")
        ),
        allowMissingColumns=True,
    )
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    continued = (F.lag("on_date").over(by_day) == F.date_sub("on_date", 1)) & F.lag("_known").over(by_day)
    summed = rows.select(
        "*",
        F.coalesce(~continued, F.lit(True)).alias("_start"),
        F.sum("_add").over(running).alias("_cum"),
        F.sum("_add_rub").over(running).alias("_cum_rub"),
        F.first("_stored", ignorenulls=True).over(running).alias("_before"),
        F.count("_stored").over(running).alias("_n_before"),
    ).where(F.col("_stored").isNull())

    follows = F.col("_before.on_date") == F.date_sub("on_date", 1)
    repeated = F.when(follows & (F.col("_n_before") > 1), F.raise_error(F.lit(_REPEATED)))
    before, before_rub = (F.when(follows, F.col("_before")[c]) for c in ("balance_out", "balance_out_rub"))
    # What the running sum holds too much (or too little) since the latest run start.
    base = F.col("_cum") - F.col("_add") - F.coalesce(repeated, before, zero_money())
    base_rub = F.col("_cum_rub") - F.col("_add_rub") - F.coalesce(before_rub, zero_money())
    based = summed.select(
        "*",
        F.last(F.when(F.col("_start"), base), ignorenulls=True).over(running).alias("_base"),
        F.last(F.when(F.col("_start"), base_rub), ignorenulls=True).over(running).alias("_base_rub"),
        *([before.alias("_prev_raw")] if detail else []),
    )
    result = based.select(
        "on_date",
        "account_rk",
        F.when(F.col("_known"), to_money(F.col("_cum") - F.col("_base"))).alias("balance_out"),
        F.when(F.col("_known"), to_money(F.col("_cum_rub") - F.col("_base_rub"))).alias("balance_out_rub"),
        *spine_columns,
        *(["_prev_raw", *_AMOUNTS] if detail else []),
    )
    if not detail:
        return result
    yesterday = F.lag("on_date").over(by_day) == F.date_sub("on_date", 1)
    opening = F.when(yesterday, F.lag("balance_out").over(by_day)).otherwise(F.col("_prev_raw"))
    return result.select("on_date", "account_rk", "balance_out", "balance_out_rub", *spine_columns, opening.alias("opening"), *_AMOUNTS)


def running_balance(
    accounts: DataFrame,
    turnover: DataFrame,
    stored: DataFrame,
    start: dt.date | str,
    end: dt.date | str,
    spine_columns: tuple[str, ...] = (),
    detail: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Balance mart rows for every day of [start, end] in one pass.

    accounts: the versioned account table; turnover: turnover mart rows (any dates, only
    [start, end] is used); stored: balance mart rows (only start - 1 is used).
    spine_columns: extra version columns to keep, such as char_type or currency_rk.
    detail, spread: see `roll_balances`.
    """
    start, end = as_date(start), as_date(end)
    boundary = stored.where(F.col("on_date") == F.lit(start - dt.timedelta(days=1)))
    days = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end)))
    return roll_balances(accounts, days, boundary, start, end, spine_columns, detail, spread)


def step_inputs(accounts: DataFrame, turnover: DataFrame, stored: DataFrame, day: dt.date | str) -> DataFrame:
    """The joined inputs of one balance day: valid accounts, yesterday's balance, today's turnover."""
    day = as_date(day)
    spine = account_days(accounts, day, day).select("on_date", "account_rk", "char_type")
    prev = stored.where(F.col("on_date") == F.lit(day - dt.timedelta(days=1))).select(
        "account_rk", F.col("balance_out").alias("_pb"), F.col("balance_out_rub").alias("_pbr")
    )
    today = turnover.where(F.col("on_date") == F.lit(day)).select("account_rk", *_AMOUNTS)
    joined = spine.join(prev, "account_rk", "left").join(today, "account_rk", "left")
    return joined.select(
        "on_date",
        "account_rk",
        "char_type",
        F.coalesce("_pb", zero_money()).alias("prev_balance_out"),
        F.coalesce("_pbr", zero_money()).alias("prev_balance_out_rub"),
        *[F.coalesce(c, zero_money()).alias(c) for c in _AMOUNTS],
    )
