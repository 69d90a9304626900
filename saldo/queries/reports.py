"""Reports over the turnover and balance of the period.

The balances come from one windowed pass over the period (`period_balances`); reports
that need a version's type or currency take it from the spine row that produced the
balance, so no second join to the account table is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from saldo.functions.calendar import day_range, month_start
from saldo.functions.money import to_base, wide_times_rate
from saldo.functions.types import ASSET, LIABILITY, MONEY, MONEY_SUM, ROUBLE, as_date
from saldo.operators.bounded import broadcast_if_small
from saldo.operators.rates import rate_grid
from saldo.operators.turnover import account_turnover, posting_legs, postings_between, with_turnover_rate
from saldo.queries.loads import OPENING_BALANCE_SQL, PERIOD_TURNOVER_SQL, RUNNING_BALANCE_SQL, period_balances, period_turnover_rows, seeded_rows
from saldo.queries.period import PERIOD_END, PERIOD_START, SEED_DATE
from saldo.sources.tables import Ledger
from saldo.sources.workspace import stage

DIRECTORY_ROWS = 100_000


def _sum0(c):
    """Sum that is 0 (not NULL) over no rows, keeping the SUM type."""
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_SUM))


def _effective_rates(ledger: Ledger, start, end) -> DataFrame:
    """(currency_rk, on_date, rate): each currency's turnover-rule rate, 1 when it has none."""
    grid = rate_grid(ledger.rates, start, end)
    return broadcast_if_small(grid.select("currency_rk", "on_date", F.col("effective_rate").alias("rate")))


def trial_frame(ledger: Ledger, start=PERIOD_START, end=PERIOD_END, seed=SEED_DATE) -> DataFrame:
    """Per account: seed balances, period turnover sums and the closing balance, in one
    aggregate over the three tagged inputs (one shuffle by account_rk)."""
    end = as_date(end)
    seed_rows = seeded_rows(ledger).where(F.col("on_date") == F.lit(as_date(seed)))
    turnover = period_turnover_rows(ledger, start, end)
    balances = period_balances(ledger, start, end, turnover=turnover)
    amounts = ["debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub"]
    tagged = (
        seed_rows.select("account_rk", F.lit("o").alias("_t"), "balance_out", "balance_out_rub")
        .unionByName(turnover.select("account_rk", F.lit("t").alias("_t"), "on_date", *amounts), allowMissingColumns=True)
        .unionByName(
            balances.select("account_rk", F.lit("b").alias("_t"), "on_date", "balance_out", "balance_out_rub"),
            allowMissingColumns=True,
        )
    )
    is_t, is_o = F.col("_t") == "t", F.col("_t") == "o"
    closing = (F.col("_t") == "b") & (F.col("on_date") == F.lit(end))
    return tagged.groupBy("account_rk").agg(
        F.max(F.when(is_o, F.col("balance_out"))).alias("opening_balance"),
        F.max(F.when(is_o, F.col("balance_out_rub"))).alias("opening_balance_rub"),
        _sum0(F.when(is_t, F.col("debet_amount"))).alias("debit_turnover"),
        _sum0(F.when(is_t, F.col("credit_amount"))).alias("credit_turnover"),
        _sum0(F.when(is_t, F.col("debet_amount_rub"))).alias("debit_turnover_rub"),
        _sum0(F.when(is_t, F.col("credit_amount_rub"))).alias("credit_turnover_rub"),
        F.max(F.when(closing, F.col("balance_out"))).alias("closing_balance"),
        F.max(F.when(closing, F.col("balance_out_rub"))).alias("closing_balance_rub"),
    )


def trial_balance(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per-account trial balance: opening, debit and credit turnover, closing."""
    return trial_frame(Ledger(spark, root), start, end).drop("opening_balance_rub")


def trial_balance_by_ledger(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Trial balance in roubles rolled up to five-digit ledger accounts."""
    ledger = Ledger(spark, root)
    tb = trial_frame(ledger, start, end)
    latest = ledger.accounts.groupBy("account_rk").agg(
        F.max_by("account_number", "data_actual_date").alias("account_number")
    )
    code = F.substring(F.regexp_replace("account_number", r"^\s+|\s+$", ""), 1, 5)
    latest = latest.select("account_rk", code.alias("ledger_account"))
    chart = broadcast_if_small(
        ledger.ledger_accounts.select("ledger_account", "ledger_account_name"), DIRECTORY_ROWS
    )
    rolled = (
        tb.join(latest, "account_rk", "left")
        .groupBy("ledger_account")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.sum("opening_balance_rub").alias("opening_rub"),
            F.sum("debit_turnover_rub").alias("debit_rub"),
            F.sum("credit_turnover_rub").alias("credit_rub"),
            F.sum("closing_balance_rub").alias("closing_rub"),
        )
    )
    return rolled.join(chart, "ledger_account", "left").select(
        "ledger_account", "ledger_account_name", "n_accounts", "opening_rub", "debit_rub", "credit_rub", "closing_rub"
    )


def daily_posting_control(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Double-entry control per business date."""
    p = postings_between(Ledger(spark, root).postings, start, end)
    c, d = F.col("credit_amount"), F.col("debet_amount")
    ca, da = F.col("credit_account_rk"), F.col("debet_account_rk")
    return p.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.sum(c).alias("credit_total"),
        F.sum(d).alias("debet_total"),
        F.count(F.when(c.isNotNull() & d.isNotNull() & (c != d), 1)).alias("n_unequal"),
        F.count(F.when(c.isNull() | d.isNull() | ca.isNull() | da.isNull(), 1)).alias("n_incomplete"),
        F.count(F.when(ca == da, 1)).alias("n_self"),
    )


DAILY_POSTING_CONTROL_SQL = """
SELECT oper_date AS on_date, count(*) AS n_postings, sum(credit_amount) AS credit_total, sum(debet_amount) AS debet_total,
  count(*) FILTER (WHERE credit_amount <> debet_amount) AS n_unequal,
  count(*) FILTER (WHERE credit_amount IS NULL OR debet_amount IS NULL OR credit_account_rk IS NULL OR debet_account_rk IS NULL) AS n_incomplete,
  count(*) FILTER (WHERE credit_account_rk = debet_account_rk) AS n_self
FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' GROUP BY ALL
"""


def turnover_by_currency(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Daily turnover per account currency, in currency units and roubles."""
    start, end = as_date(start), as_date(end)
    ledger = Ledger(spark, root)
    t = account_turnover(ledger.postings, ledger.accounts, ledger.rates, start, end, keep_currency=True)
    grouped = t.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("debet_amount").alias("debet_amount"),
        F.sum("credit_amount_rub").alias("credit_amount_rub"),
        F.sum("debet_amount_rub").alias("debet_amount_rub"),
    )
    first = F.greatest(F.col("data_actual_date"), F.lit(start))
    last = F.least(F.col("data_actual_end_date"), F.lit(end))
    codes = (
        ledger.currencies.select("currency_rk", F.explode(day_range(first, last)).alias("on_date"), "code_iso_char")
        .groupBy("currency_rk", "on_date")
        .agg(F.max(F.upper(F.regexp_replace("code_iso_char", r"^\s+|\s+$", ""))).alias("code"))
    )
    return grouped.join(broadcast_if_small(codes), ["on_date", "currency_rk"], "left").select(
        "on_date", "currency_rk", "code", "n_accounts", "credit_amount", "debet_amount", "credit_amount_rub", "debet_amount_rub"
    )


def balance_by_currency(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Daily closing balances summed per account currency."""
    b = period_balances(Ledger(spark, root), start, end, ("currency_rk",))
    return b.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count(F.when(F.col("balance_out").isNull(), 1)).alias("n_null"),
        F.sum("balance_out").alias("balance_out"),
        F.sum("balance_out_rub").alias("balance_out_rub"),
    )


def fx_revaluation_gap(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """How far each foreign-currency rouble balance is from its value at the day's rate."""
    ledger = Ledger(spark, root)
    b = period_balances(ledger, start, end, ("currency_rk",)).where(
        F.col("balance_out").isNotNull() & F.col("balance_out_rub").isNotNull() & ~F.col("currency_rk").eqNullSafe(F.lit(ROUBLE))
    )
    rated = b.join(_effective_rates(ledger, start, end), ["currency_rk", "on_date"], "left").withColumn(
        "rate", F.coalesce("rate", F.lit(1).cast("decimal(14,8)"))
    )
    revalued = to_base(F.col("balance_out"), F.col("rate"))
    return rated.select(
        "on_date", "account_rk", "currency_rk", "balance_out", "rate",
        revalued.alias("revalued_rub"), "balance_out_rub", (revalued - F.col("balance_out_rub")).alias("gap_rub"),
    )


def dormant_accounts(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Accounts carried in the balance mart that had no turnover in the period."""
    ledger = Ledger(spark, root)
    b = period_balances(ledger, start, end)
    moved = period_turnover_rows(ledger, start, end).select("account_rk").distinct()
    per = b.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.max("on_date").alias("last_date"),
        F.max_by(F.struct("balance_out", "balance_out_rub"), "on_date").alias("_last"),
    )
    return per.join(moved, "account_rk", "left_anti").select(
        "account_rk", "n_days", "last_date", F.col("_last.balance_out").alias("last_balance"), F.col("_last.balance_out_rub").alias("last_balance_rub")
    )


def red_balances(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Negative closing balances with the length of the run of negative days ending there."""
    b = period_balances(Ledger(spark, root), start, end, ("char_type",)).where(F.col("balance_out") < 0)
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    island = F.date_sub("on_date", F.row_number().over(by_day))
    marked = b.withColumn("_island", island)
    streak = F.row_number().over(Window.partitionBy("account_rk", "_island").orderBy("on_date"))
    return marked.select("on_date", "account_rk", "char_type", "balance_out", "balance_out_rub", streak.alias("streak"))


def top_accounts_by_turnover(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END, k: int = 10) -> DataFrame:
    """The k accounts with the largest rouble turnover each day.

    The filter on row_number lets Spark keep only k rows per day in each task before the
    shuffle (a window group limit), so a day's full turnover never meets in one task.
    """
    t = period_turnover_rows(Ledger(spark, root), start, end)
    volume = (F.col("credit_amount_rub") + F.col("debet_amount_rub")).alias("volume_rub")
    w = Window.partitionBy("on_date").orderBy(F.col("volume_rub").desc(), F.col("account_rk").asc())
    ranked = t.select("on_date", "account_rk", volume).withColumn("place", F.row_number().over(w))
    return ranked.where(F.col("place") <= k).select("on_date", "place", "account_rk", "volume_rub")


def largest_postings(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END, k: int = 20) -> DataFrame:
    """The k largest postings of each day by debited amount (window group limit, as above)."""
    p = postings_between(Ledger(spark, root).postings, start, end).where(F.col("debet_amount").isNotNull())
    w = Window.partitionBy("oper_date").orderBy(
        F.col("debet_amount").desc(),
        F.col("credit_amount").desc_nulls_last(),
        F.col("credit_account_rk").asc_nulls_last(),
        F.col("debet_account_rk").asc_nulls_last(),
    )
    ranked = p.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
    return ranked.select(
        F.col("oper_date").alias("on_date"), "place", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"
    )


LARGEST_POSTINGS_SQL = """
SELECT on_date, place, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM (
  SELECT oper_date AS on_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    CAST(row_number() OVER (PARTITION BY oper_date ORDER BY debet_amount DESC, credit_amount DESC NULLS LAST,
      credit_account_rk ASC NULLS LAST, debet_account_rk ASC NULLS LAST) AS INTEGER) AS place
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' AND debet_amount IS NOT NULL
) WHERE place <= 20
"""


def account_statement(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Opening balance, debits, credits and closing balance of each account-day."""
    b = period_balances(Ledger(spark, root), start, end, ("char_type",), detail=True)
    return b.select(
        "on_date", "account_rk", "char_type", "opening", "debet_amount", "credit_amount", F.col("balance_out").alias("closing")
    )


def currency_position(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Open position per foreign currency and day: assets minus liabilities."""
    ledger = Ledger(spark, root)
    b = period_balances(ledger, start, end, ("char_type", "currency_rk")).where(
        F.col("balance_out").isNotNull() & ~F.col("currency_rk").eqNullSafe(F.lit(ROUBLE))
    )
    grouped = b.groupBy("on_date", "currency_rk").agg(
        _sum0(F.when(F.col("char_type") == ASSET, F.col("balance_out"))).alias("assets"),
        _sum0(F.when(F.col("char_type") == LIABILITY, F.col("balance_out"))).alias("liabilities"),
    )
    net = F.col("assets") - F.col("liabilities")
    rated = grouped.join(_effective_rates(ledger, start, end), ["currency_rk", "on_date"], "left")
    return rated.select(
        "on_date", "currency_rk", "assets", "liabilities", net.alias("net_position"),
        wide_times_rate(net, F.col("rate"), DecimalType(38, 8)).alias("net_position_rub"),
    )


def closed_with_balance(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Accounts closed in the period, with no later version, that still hold money."""
    start, end = as_date(start), as_date(end)
    ledger = Ledger(spark, root)
    latest = Window.partitionBy("account_rk")
    v = ledger.accounts.select(
        "account_rk", "data_actual_date", "data_actual_end_date", F.max("data_actual_date").over(latest).alias("_last_start")
    )
    closed = v.where(
        (F.col("data_actual_date") == F.col("_last_start"))
        & F.col("data_actual_end_date").between(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    ).select("account_rk", F.col("data_actual_end_date").alias("closed_on"))
    b = period_balances(ledger, start, end).select(
        "account_rk", F.col("on_date").alias("closed_on"), F.col("balance_out").alias("last_balance"), F.col("balance_out_rub").alias("last_balance_rub")
    )
    held = closed.join(b, ["account_rk", "closed_on"], "inner").where(
        F.col("last_balance").isNotNull() & (F.col("last_balance") != 0)
    )
    legs = posting_legs(postings_between(ledger.postings, start, end).withColumn(
        "debet_account_rk", F.when(~F.col("debet_account_rk").eqNullSafe(F.col("credit_account_rk")), F.col("debet_account_rk"))
    ))
    per_day = legs.where(F.col("account_rk").isNotNull()).groupBy("account_rk", "on_date").agg(F.count(F.lit(1)).alias("n"))
    later = held.join(per_day, (held["account_rk"] == per_day["account_rk"]) & (per_day["on_date"] > held["closed_on"]), "left")
    return later.groupBy(held["account_rk"], "closed_on", "last_balance", "last_balance_rub").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_later")
    )


def monthly_turnover(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Turnover per account and calendar month, with the number of active days."""
    t = period_turnover_rows(Ledger(spark, root), start, end)
    return t.groupBy(month_start(F.col("on_date")).alias("month_start"), "account_rk").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("credit_amount").alias("credit_amount"),
        F.sum("credit_amount_rub").alias("credit_amount_rub"),
        F.sum("debet_amount").alias("debet_amount"),
        F.sum("debet_amount_rub").alias("debet_amount_rub"),
    )


def counterparty_flows(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Monthly flows between each ordered pair of credited and debited accounts."""
    p = postings_between(Ledger(spark, root).postings, start, end).where(
        F.col("credit_account_rk").isNotNull() & F.col("debet_account_rk").isNotNull()
    )
    return p.groupBy(month_start(F.col("oper_date")).alias("month_start"), "credit_account_rk", "debet_account_rk").agg(
        F.count(F.lit(1)).alias("n_postings"), F.sum("credit_amount").alias("credit_amount"), F.sum("debet_amount").alias("debet_amount")
    )


COUNTERPARTY_FLOWS_SQL = """
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, credit_account_rk, debet_account_rk,
  count(*) AS n_postings, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount
FROM ft_posting_f
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
GROUP BY ALL
"""


def account_balance_stats(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per-account statistics of the daily closing balance over the period."""
    b = period_balances(Ledger(spark, root), start, end)
    x = F.col("balance_out")
    return b.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(x.isNull(), 1)).alias("n_null"),
        F.min(x).alias("min_balance"),
        F.max(x).alias("max_balance"),
        F.avg(x).cast("double").alias("avg_balance"),
        F.stddev_samp(x.cast("double")).alias("stddev_balance"),
    )


def implied_rate_deviation(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Cross-currency postings whose two legs disagree once converted to roubles.

    The deviation is NULL where the credit leg is worth nothing once rounded."""
    ledger = Ledger(spark, root)
    p = postings_between(ledger.postings, start, end).where(
        F.col("credit_amount").isNotNull() & (F.col("credit_amount") != 0)
        & F.col("debet_amount").isNotNull() & (F.col("debet_amount") != 0)
        & F.col("credit_account_rk").isNotNull() & F.col("debet_account_rk").isNotNull()
    )
    days = posting_legs(p).select("on_date", "account_rk").distinct()
    lookup = stage(with_turnover_rate(days, ledger.accounts, ledger.rates, start, end).select(
        "on_date", "account_rk", "currency_rk", "rate"
    ))
    base = p.withColumn("on_date", F.col("oper_date"))

    def side(df, account, prefix):
        lk = lookup.select(
            "on_date", F.col("account_rk").alias(account),
            F.col("currency_rk").alias(f"{prefix}_currency_rk"), F.col("rate").alias(f"_{prefix}_rate"),
        )
        return df.join(lk, ["on_date", account], "left")

    both = side(side(base, "credit_account_rk", "credit"), "debet_account_rk", "debet")
    cross = both.where(
        F.col("credit_currency_rk").isNotNull() & F.col("debet_currency_rk").isNotNull()
        & (F.col("credit_currency_rk") != F.col("debet_currency_rk"))
    )
    credit_rub = to_base(F.col("credit_amount"), F.col("_credit_rate"))
    debet_rub = to_base(F.col("debet_amount"), F.col("_debet_rate"))
    out = cross.select(
        "on_date", "credit_account_rk", "debet_account_rk", "credit_currency_rk", "debet_currency_rk",
        credit_rub.alias("credit_rub"), debet_rub.alias("debet_rub"),
    )
    return out.withColumn("deviation", F.try_divide(F.col("debet_rub").cast("double"), F.col("credit_rub").cast("double")) - 1)


def type_change_carryover(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Back-to-back versions that change type or currency, with the balance carried over."""
    start, end = as_date(start), as_date(end)
    ledger = Ledger(spark, root)
    old = ledger.accounts.where(F.col("data_actual_end_date").isNotNull()).select(
        "account_rk", F.date_add("data_actual_end_date", 1).alias("change_date"),
        F.col("char_type").alias("old_char_type"), F.col("currency_rk").alias("old_currency_rk"),
    )
    new = ledger.accounts.select(
        "account_rk", F.col("data_actual_date").alias("change_date"),
        F.col("char_type").alias("new_char_type"), F.col("currency_rk").alias("new_currency_rk"),
    ).where(F.col("change_date").between(F.lit(start), F.lit(end)))
    pairs = old.join(new, ["account_rk", "change_date"]).where(
        ~F.col("old_char_type").eqNullSafe(F.col("new_char_type")) | ~F.col("old_currency_rk").eqNullSafe(F.col("new_currency_rk"))
    )
    stored = period_balances(ledger, start, end).unionByName(
        seeded_rows(ledger).where(F.col("on_date") == F.lit(start - dt.timedelta(days=1)))
    ).select("account_rk", F.date_add("on_date", 1).alias("change_date"),
             F.col("balance_out").alias("carried_balance"), F.col("balance_out_rub").alias("carried_balance_rub"))
    return pairs.join(stored, ["account_rk", "change_date"], "left").select(
        "account_rk", "change_date", "old_char_type", "new_char_type", "old_currency_rk", "new_currency_rk",
        "carried_balance", "carried_balance_rub",
    )


def turnover_concentration(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """How concentrated each day's rouble turnover is: top account, its share, and HHI.

    One aggregate per day: HHI is the sum of squared volumes over the squared total.
    """
    t = period_turnover_rows(Ledger(spark, root), start, end)
    v = (F.abs("credit_amount_rub") + F.abs("debet_amount_rub")).alias("volume")
    per = t.select("on_date", "account_rk", v).groupBy("on_date").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("volume").alias("total_volume"),
        F.max_by("account_rk", F.struct(F.col("volume"), -F.col("account_rk"))).alias("top_account"),
        F.max("volume").alias("_top"),
        F.sum(F.col("volume").cast("double") * F.col("volume").cast("double")).alias("_sq"),
    )
    total = F.col("total_volume").cast("double")
    return per.select(
        "on_date", "n_accounts", "total_volume", "top_account",
        F.when(F.col("total_volume") != 0, F.col("_top").cast("double") / total).alias("top_share"),
        F.when(F.col("total_volume") != 0, F.col("_sq") / (total * total)).alias("hhi"),
    )


def _on_period_turnover(select: str) -> str:
    """A statement over `t`, the period's turnover rows."""
    return f"WITH t AS ({PERIOD_TURNOVER_SQL})\n{select.strip()}"


MONTHLY_TURNOVER_SQL = _on_period_turnover("""
SELECT CAST(date_trunc('month', on_date) AS DATE) AS month_start, account_rk, count(*) AS active_days,
  sum(credit_amount) AS credit_amount, sum(credit_amount_rub) AS credit_amount_rub,
  sum(debet_amount) AS debet_amount, sum(debet_amount_rub) AS debet_amount_rub
FROM t GROUP BY ALL
""")

TOP_ACCOUNTS_BY_TURNOVER_SQL = _on_period_turnover("""
SELECT on_date, place, account_rk, volume_rub FROM (
  SELECT on_date, account_rk, credit_amount_rub + debet_amount_rub AS volume_rub,
    CAST(row_number() OVER (PARTITION BY on_date ORDER BY credit_amount_rub + debet_amount_rub DESC, account_rk) AS INTEGER) AS place
  FROM t) WHERE place <= 10
""")

TURNOVER_CONCENTRATION_SQL = _on_period_turnover("""
, v AS (SELECT on_date, account_rk, abs(credit_amount_rub) + abs(debet_amount_rub) AS volume FROM t),
s AS (SELECT on_date, count(*) AS n_accounts, sum(volume) AS total_volume FROM v GROUP BY ALL),
top AS (SELECT on_date, account_rk, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY on_date ORDER BY volume DESC, account_rk) AS rn FROM v) WHERE rn = 1)
SELECT s.on_date, s.n_accounts, s.total_volume, top.account_rk AS top_account,
  CASE WHEN s.total_volume <> 0 THEN CAST(top.volume AS DOUBLE) / CAST(s.total_volume AS DOUBLE) END AS top_share,
  CASE WHEN s.total_volume <> 0 THEN (SELECT sum(power(CAST(v.volume AS DOUBLE) / CAST(s.total_volume AS DOUBLE), 2))
                                      FROM v WHERE v.on_date = s.on_date) END AS hhi
FROM s JOIN top ON top.on_date = s.on_date
""")

TURNOVER_BY_CURRENCY_SQL = _on_period_turnover("""
, c AS (
  SELECT t.*, (SELECT a.currency_rk FROM md_account_d a WHERE a.account_rk = t.account_rk
      AND t.on_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')) AS currency_rk
  FROM t)
SELECT on_date, currency_rk,
  (SELECT max(upper(trim(regexp_replace(code_iso_char, '^\\s+|\\s+$', '', 'g')))) FROM md_currency_d m
    WHERE m.currency_rk = c.currency_rk AND c.on_date BETWEEN m.data_actual_date AND m.data_actual_end_date) AS code,
  count(*) AS n_accounts, sum(credit_amount) AS credit_amount, sum(debet_amount) AS debet_amount,
  sum(credit_amount_rub) AS credit_amount_rub, sum(debet_amount_rub) AS debet_amount_rub
FROM c GROUP BY on_date, currency_rk
""")


def balance_rollforward(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per account, whether the period's closing balance follows from the opening balance
    and the signed turnover, and how often the chain of days breaks.

    opening_balance: stored balance of the day before start (NULL if none). signed_turnover:
    the sum, over the account's balance days of known type, of debit minus credit for assets
    and credit minus debit for liabilities. expected_closing: opening (0 if NULL) plus
    signed_turnover. closing_balance: the balance on end (NULL if none). n_breaks: balance
    days after the account's first day of the period whose previous day has no balance (a
    validity gap or an unknown type), where the roll restarts from zero. difference:
    closing minus expected; non-zero only where breaks, a missing end row or an
    unknown-type end day explain it.
    """
    end = as_date(end)
    b = period_balances(Ledger(spark, root), start, end, ("char_type",), detail=True)
    first_day = F.min("on_date").over(Window.partitionBy("account_rk"))
    rows = b.select("*", first_day.alias("_first"))
    signed_day = F.when(F.col("char_type") == ASSET, F.col("debet_amount") - F.col("credit_amount")).when(
        F.col("char_type") == LIABILITY, F.col("credit_amount") - F.col("debet_amount")
    )
    per = rows.groupBy("account_rk").agg(
        F.max(F.when(F.col("on_date") == F.col("_first"), F.col("opening"))).alias("_opening_first"),
        F.min("_first").alias("_first"),
        _sum0(signed_day).alias("signed_turnover"),
        F.max(F.when(F.col("on_date") == F.lit(end), F.col("balance_out"))).alias("closing_balance"),
        F.count(F.when((F.col("on_date") > F.col("_first")) & F.col("opening").isNull(), 1)).alias("n_breaks"),
    )
    opening = F.when(F.col("_first") == F.lit(as_date(start)), F.col("_opening_first"))
    expected = F.coalesce(opening, F.lit(0).cast(MONEY)) + F.col("signed_turnover")
    return per.select(
        "account_rk",
        opening.alias("opening_balance"),
        "signed_turnover",
        expected.alias("expected_closing"),
        "closing_balance",
        (F.col("closing_balance") - expected).alias("difference"),
        "n_breaks",
    )


def _on_balances(select: str) -> str:
    """A statement over `b`, the period's balances, and `v`, the version behind each row."""
    from_balances = f"""
WITH b AS ({RUNNING_BALANCE_SQL}),
v AS (
  SELECT b.*, a.char_type, a.currency_rk FROM b JOIN md_account_d a ON a.account_rk = b.account_rk
    AND a.data_actual_end_date IS NOT NULL AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
)
"""
    return from_balances + select.strip()


ACCOUNT_BALANCE_STATS_SQL = _on_balances("""
SELECT account_rk, count(*) AS n_days, count(*) FILTER (WHERE balance_out IS NULL) AS n_null,
  min(balance_out) AS min_balance, max(balance_out) AS max_balance,
  CAST(avg(balance_out) AS DOUBLE) AS avg_balance, stddev_samp(CAST(balance_out AS DOUBLE)) AS stddev_balance
FROM b GROUP BY ALL
""")

BALANCE_BY_CURRENCY_SQL = _on_balances("""
SELECT on_date, currency_rk, count(*) AS n_accounts, count(*) FILTER (WHERE balance_out IS NULL) AS n_null,
  sum(balance_out) AS balance_out, sum(balance_out_rub) AS balance_out_rub
FROM v GROUP BY ALL
""")

DORMANT_ACCOUNTS_SQL = _on_balances(f"""
, t AS ({PERIOD_TURNOVER_SQL})
SELECT account_rk, count(*) AS n_days, max(on_date) AS last_date,
  arg_max(balance_out, on_date) AS last_balance, arg_max(balance_out_rub, on_date) AS last_balance_rub
FROM b WHERE account_rk NOT IN (SELECT account_rk FROM t) GROUP BY ALL
""")

RED_BALANCES_SQL = _on_balances("""
, n AS (SELECT v.*, on_date - CAST(row_number() OVER (PARTITION BY account_rk ORDER BY on_date) AS INTEGER) AS island
        FROM v WHERE balance_out < 0)
SELECT on_date, account_rk, char_type, balance_out, balance_out_rub,
  CAST(row_number() OVER (PARTITION BY account_rk, island ORDER BY on_date) AS INTEGER) AS streak
FROM n
""")

_RATE_ON_DAY = """(SELECT max(r.reduced_course) FROM md_exchange_rate_d r WHERE r.currency_rk = {c} AND r.data_actual_date =
    (SELECT max(r2.data_actual_date) FROM md_exchange_rate_d r2 WHERE r2.currency_rk = {c} AND r2.data_actual_date <= {d}))"""

ACCOUNT_STATEMENT_SQL = _on_balances(f"""
, t AS ({PERIOD_TURNOVER_SQL}),
m AS (SELECT on_date, account_rk, balance_out FROM b
      UNION ALL SELECT on_date, account_rk, balance_out FROM ({OPENING_BALANCE_SQL}) WHERE on_date = DATE '2017-12-31')
SELECT v.on_date, v.account_rk, v.char_type, p.balance_out AS opening,
  CAST(coalesce(t.debet_amount, 0) AS DECIMAL(23,8)) AS debet_amount,
  CAST(coalesce(t.credit_amount, 0) AS DECIMAL(23,8)) AS credit_amount, v.balance_out AS closing
FROM v LEFT JOIN m p ON p.account_rk = v.account_rk AND p.on_date = v.on_date - 1
LEFT JOIN t ON t.account_rk = v.account_rk AND t.on_date = v.on_date
""")

FX_REVALUATION_GAP_SQL = _on_balances(f"""
, x AS (
  SELECT v.*, CAST(coalesce({_RATE_ON_DAY.format(c="v.currency_rk", d="v.on_date")}, 1) AS DECIMAL(14,8)) AS rate
  FROM v WHERE balance_out IS NOT NULL AND balance_out_rub IS NOT NULL AND currency_rk IS DISTINCT FROM 643
)
SELECT on_date, account_rk, currency_rk, balance_out, rate, CAST(balance_out * rate AS DECIMAL(23,8)) AS revalued_rub,
  balance_out_rub, CAST(balance_out * rate AS DECIMAL(23,8)) - balance_out_rub AS gap_rub
FROM x
""")

CURRENCY_POSITION_SQL = _on_balances(f"""
, g AS (
  SELECT on_date, currency_rk,
    coalesce(sum(balance_out) FILTER (WHERE char_type = 'А'), 0) AS assets,
    coalesce(sum(balance_out) FILTER (WHERE char_type = 'П'), 0) AS liabilities
  FROM v WHERE balance_out IS NOT NULL AND currency_rk IS DISTINCT FROM 643 GROUP BY ALL
)
SELECT on_date, currency_rk, assets, liabilities, assets - liabilities AS net_position,
  CAST((assets - liabilities) * coalesce({_RATE_ON_DAY.format(c="g.currency_rk", d="g.on_date")}, 1) AS DECIMAL(38,8)) AS net_position_rub
FROM g
""")

TRIAL_BALANCE_SQL = _on_balances(f"""
, t AS ({PERIOD_TURNOVER_SQL}),
o AS (SELECT * FROM ({OPENING_BALANCE_SQL}) WHERE on_date = DATE '2017-12-31'),
acc AS (SELECT account_rk FROM o UNION SELECT account_rk FROM b UNION SELECT account_rk FROM t)
SELECT acc.account_rk,
  (SELECT max(balance_out) FROM o WHERE o.account_rk = acc.account_rk) AS opening_balance,
  (SELECT coalesce(sum(debet_amount), 0) FROM t WHERE t.account_rk = acc.account_rk) AS debit_turnover,
  (SELECT coalesce(sum(credit_amount), 0) FROM t WHERE t.account_rk = acc.account_rk) AS credit_turnover,
  (SELECT coalesce(sum(debet_amount_rub), 0) FROM t WHERE t.account_rk = acc.account_rk) AS debit_turnover_rub,
  (SELECT coalesce(sum(credit_amount_rub), 0) FROM t WHERE t.account_rk = acc.account_rk) AS credit_turnover_rub,
  (SELECT max(balance_out) FROM b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2018-03-31') AS closing_balance,
  (SELECT max(balance_out_rub) FROM b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2018-03-31') AS closing_balance_rub
FROM acc
""")

TYPE_CHANGE_CARRYOVER_SQL = _on_balances(f"""
, m AS (SELECT on_date, account_rk, balance_out, balance_out_rub FROM b
        UNION ALL SELECT * FROM ({OPENING_BALANCE_SQL}) WHERE on_date = DATE '2017-12-31')
SELECT n.account_rk, n.data_actual_date AS change_date, o.char_type AS old_char_type, n.char_type AS new_char_type,
  o.currency_rk AS old_currency_rk, n.currency_rk AS new_currency_rk,
  m.balance_out AS carried_balance, m.balance_out_rub AS carried_balance_rub
FROM md_account_d o JOIN md_account_d n ON n.account_rk = o.account_rk AND n.data_actual_date = o.data_actual_end_date + 1
LEFT JOIN m ON m.account_rk = n.account_rk AND m.on_date = n.data_actual_date - 1
WHERE n.data_actual_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  AND (o.char_type IS DISTINCT FROM n.char_type OR o.currency_rk IS DISTINCT FROM n.currency_rk)
""")

CLOSED_WITH_BALANCE_SQL = _on_balances("""
, c AS (
  SELECT a.account_rk, a.data_actual_end_date AS closed_on FROM md_account_d a
  WHERE a.data_actual_end_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-30'
    AND NOT EXISTS (SELECT 1 FROM md_account_d a2 WHERE a2.account_rk = a.account_rk AND a2.data_actual_date > a.data_actual_date)
)
SELECT c.account_rk, c.closed_on, b.balance_out AS last_balance, b.balance_out_rub AS last_balance_rub,
  (SELECT count(*) FROM ft_posting_f p WHERE p.oper_date > c.closed_on AND p.oper_date <= DATE '2018-03-31'
     AND (p.credit_account_rk = c.account_rk OR p.debet_account_rk = c.account_rk)) AS n_later
FROM c JOIN b ON b.account_rk = c.account_rk AND b.on_date = c.closed_on
WHERE b.balance_out IS NOT NULL AND b.balance_out <> 0
""")

IMPLIED_RATE_DEVIATION_SQL = f"""
WITH p AS (
  SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
    AND credit_amount IS NOT NULL AND credit_amount <> 0 AND debet_amount IS NOT NULL AND debet_amount <> 0
), c AS (
  SELECT p.*,
    (SELECT a.currency_rk FROM md_account_d a WHERE a.account_rk = p.credit_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')) AS cc,
    (SELECT a.currency_rk FROM md_account_d a WHERE a.account_rk = p.debet_account_rk
       AND p.oper_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')) AS dc
  FROM p
), r AS (
  SELECT c.*,
    CAST(coalesce({_RATE_ON_DAY.format(c="c.cc", d="c.oper_date")}, 1) AS DECIMAL(14,8)) AS cr,
    CAST(coalesce({_RATE_ON_DAY.format(c="c.dc", d="c.oper_date")}, 1) AS DECIMAL(14,8)) AS dr
  FROM c WHERE cc IS NOT NULL AND dc IS NOT NULL AND cc <> dc
)
SELECT oper_date AS on_date, credit_account_rk, debet_account_rk, cc AS credit_currency_rk, dc AS debet_currency_rk,
  CAST(credit_amount * cr AS DECIMAL(23,8)) AS credit_rub, CAST(debet_amount * dr AS DECIMAL(23,8)) AS debet_rub,
  CAST(CAST(debet_amount * dr AS DECIMAL(23,8)) AS DOUBLE) / CAST(CAST(credit_amount * cr AS DECIMAL(23,8)) AS DOUBLE) - 1 AS deviation
FROM r
"""

TRIAL_BALANCE_BY_LEDGER_SQL = _on_balances(f"""
, t AS ({PERIOD_TURNOVER_SQL}),
o AS (SELECT * FROM ({OPENING_BALANCE_SQL}) WHERE on_date = DATE '2017-12-31'),
acc AS (SELECT account_rk FROM o UNION SELECT account_rk FROM b UNION SELECT account_rk FROM t),
tb AS (
  SELECT acc.account_rk,
    (SELECT max(balance_out_rub) FROM o WHERE o.account_rk = acc.account_rk) AS opening_rub,
    (SELECT coalesce(sum(debet_amount_rub), 0) FROM t WHERE t.account_rk = acc.account_rk) AS debit_rub,
    (SELECT coalesce(sum(credit_amount_rub), 0) FROM t WHERE t.account_rk = acc.account_rk) AS credit_rub,
    (SELECT max(balance_out_rub) FROM b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2018-03-31') AS closing_rub,
    (SELECT substr(regexp_replace(arg_max(a.account_number, a.data_actual_date), '^\\s+|\\s+$', '', 'g'), 1, 5)
       FROM md_account_d a WHERE a.account_rk = acc.account_rk) AS ledger_account
  FROM acc
)
SELECT tb.ledger_account, (SELECT l.ledger_account_name FROM md_ledger_account_s l WHERE l.ledger_account = tb.ledger_account) AS ledger_account_name,
  count(*) AS n_accounts, sum(opening_rub) AS opening_rub, sum(debit_rub) AS debit_rub, sum(credit_rub) AS credit_rub,
  sum(closing_rub) AS closing_rub
FROM tb GROUP BY tb.ledger_account
""")

BALANCE_ROLLFORWARD_SQL = _on_balances(f"""
, t AS ({PERIOD_TURNOVER_SQL}),
m AS (SELECT on_date, account_rk, balance_out FROM b
      UNION ALL SELECT on_date, account_rk, balance_out FROM ({OPENING_BALANCE_SQL}) WHERE on_date = DATE '2017-12-31'),
x AS (
  SELECT v.on_date, v.account_rk, v.char_type, v.balance_out, p.balance_out AS opening,
    coalesce(t.debet_amount, 0) AS d, coalesce(t.credit_amount, 0) AS c,
    min(v.on_date) OVER (PARTITION BY v.account_rk) AS first_day
  FROM v LEFT JOIN m p ON p.account_rk = v.account_rk AND p.on_date = v.on_date - 1
  LEFT JOIN t ON t.account_rk = v.account_rk AND t.on_date = v.on_date
), g AS (
  SELECT account_rk,
    max(CASE WHEN on_date = first_day AND first_day = DATE '2018-01-01' THEN opening END) AS opening_balance,
    coalesce(sum(CASE char_type WHEN 'А' THEN d - c WHEN 'П' THEN c - d END), 0) AS signed_turnover,
    max(CASE WHEN on_date = DATE '2018-03-31' THEN balance_out END) AS closing_balance,
    count(*) FILTER (WHERE on_date > first_day AND opening IS NULL) AS n_breaks
  FROM x GROUP BY ALL
)
SELECT account_rk, opening_balance, signed_turnover, coalesce(opening_balance, 0) + signed_turnover AS expected_closing,
  closing_balance, closing_balance - (coalesce(opening_balance, 0) + signed_turnover) AS difference, n_breaks
FROM g
""")
