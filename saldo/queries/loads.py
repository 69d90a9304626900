"""Mart loads as runnable jobs: each builds fresh marts and returns what it stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.calendar import calendar
from saldo.functions.types import BALANCE_MART, TURNOVER_MART, as_date
from saldo.operators.balance import opening_balance as opening_rows
from saldo.operators.balance import running_balance as roll
from saldo.operators.balance import step_inputs as inputs_of_day
from saldo.operators.turnover import account_turnover
from saldo.plans.loads import Warehouse, backfill, load_balance, load_turnover, seed_balance
from saldo.sources.workspace import new_workspace
from saldo.queries.period import PERIOD_END, PERIOD_START, SEED_DATE
from saldo.sources.tables import Ledger


def fresh_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, new_workspace(spark, name)).ensure()


def daily_turnover(spark: SparkSession, root: str, day: dt.date | str = dt.date(2018, 1, 31)) -> DataFrame:
    """Load the turnover mart for one business date and return its stored rows."""
    wh = fresh_warehouse(spark, "daily-turnover")
    load_turnover(wh, Ledger(spark, root), day)
    return wh.marts.read(TURNOVER_MART, day, day)


def period_turnover(
    spark: SparkSession, root: str, start: dt.date | str = PERIOD_START, end: dt.date | str = PERIOD_END
) -> DataFrame:
    """Load the turnover mart for every date of [start, end] in one pass."""
    wh = fresh_warehouse(spark, "period-turnover")
    load_turnover(wh, Ledger(spark, root), start, end)
    return wh.marts.read(TURNOVER_MART, start, end)


def opening_balance(spark: SparkSession, root: str, seed: dt.date | str = SEED_DATE) -> DataFrame:
    """Seed a fresh balance mart from the snapshot and return the stored rows."""
    wh = fresh_warehouse(spark, "opening-balance")
    seed_balance(wh, Ledger(spark, root), seed)
    return wh.marts.read(BALANCE_MART)


def daily_balance(spark: SparkSession, root: str, day: dt.date | str = PERIOD_START) -> DataFrame:
    """Seed, bring both marts up to the day before, then load turnover and balance for day."""
    day = as_date(day)
    ledger = Ledger(spark, root)
    wh = fresh_warehouse(spark, "daily-balance")
    seed_balance(wh, ledger, SEED_DATE)
    if day - dt.timedelta(days=1) > SEED_DATE:
        backfill(wh, ledger, SEED_DATE + dt.timedelta(days=1), day - dt.timedelta(days=1))
    load_turnover(wh, ledger, day)
    load_balance(wh, ledger, day)
    return wh.marts.read(BALANCE_MART, day, day)


def period_backfill(
    spark: SparkSession, root: str, start: dt.date | str = PERIOD_START, end: dt.date | str = PERIOD_END
) -> DataFrame:
    """Seed, rebuild both marts for [start, end], and return the stored balances of the range."""
    ledger = Ledger(spark, root)
    wh = fresh_warehouse(spark, "period-backfill")
    seed_balance(wh, ledger, SEED_DATE)
    backfill(wh, ledger, start, end)
    return wh.marts.read(BALANCE_MART, start, end)


def period_turnover_rows(ledger: Ledger, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Turnover rows of [start, end] as the loads compute them, without writing."""
    return account_turnover(ledger.postings, ledger.accounts, ledger.rates, start, end)


def seeded_rows(ledger: Ledger, seed=SEED_DATE) -> DataFrame:
    """Opening balance rows as the seed load computes them, without writing."""
    return opening_rows(ledger.snapshot, ledger.rates, seed)


def period_balances(
    ledger: Ledger,
    start=PERIOD_START,
    end=PERIOD_END,
    spine_columns: tuple[str, ...] = (),
    detail: bool = False,
    turnover: DataFrame | None = None,
) -> DataFrame:
    """Running balances of [start, end] from the seed, without writing. turnover may be
    passed in when the caller also uses it, so both uses share one plan."""
    turnover = period_turnover_rows(ledger, start, end) if turnover is None else turnover
    return roll(ledger.accounts, turnover, seeded_rows(ledger), start, end, spine_columns, detail)


def running_balance(
    spark: SparkSession, root: str, start: dt.date | str = PERIOD_START, end: dt.date | str = PERIOD_END
) -> DataFrame:
    """All daily balances of [start, end] in one pass from the seeded balances."""
    return period_balances(Ledger(spark, root), start, end)


def mart_rows(ledger: Ledger, start=PERIOD_START, end=PERIOD_END, turnover: DataFrame | None = None) -> DataFrame:
    """The balance mart after seeding and loading [start, end], computed without writing:
    seed rows of dates outside the range plus the period's rolled rows."""
    start, end = as_date(start), as_date(end)
    seed = seeded_rows(ledger).where(~F.col("on_date").between(F.lit(start), F.lit(end)))
    return seed.unionByName(period_balances(ledger, start, end, turnover=turnover))


def listing(balances: DataFrame) -> DataFrame:
    """Balance mart rows by date, then account."""
    return balances.orderBy("on_date", "account_rk")


def history(balances: DataFrame, account_rk: int) -> DataFrame:
    """One account's balance mart rows by date."""
    return balances.where(F.col("account_rk") == F.lit(account_rk)).orderBy("on_date")


def latest_balances(balances: DataFrame, day: dt.date | str) -> DataFrame:
    """Each account's latest balance mart row on or before day, NULL values included."""
    rows = balances.where(F.col("on_date") <= F.lit(as_date(day)))
    latest = rows.groupBy("account_rk").agg(
        F.max_by(F.struct("on_date", "balance_out", "balance_out_rub"), "on_date").alias("r")
    )
    return latest.select(
        "account_rk",
        F.col("r.on_date").alias("of_date"),
        F.col("r.balance_out").alias("balance_out"),
        F.col("r.balance_out_rub").alias("balance_out_rub"),
    )


def balance_listing(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """The whole balance mart after seeding and the period load, by date, then account."""
    return listing(mart_rows(Ledger(spark, root), start, end))


def account_history(spark: SparkSession, root: str, account_rk: int = 101) -> DataFrame:
    """One account's balances by date. The filter on the window's partition key is pushed
    below the balance windows, and only postings that name the account are aggregated."""
    ledger = Ledger(spark, root)
    own = ledger.postings.where((F.col("credit_account_rk") == account_rk) | (F.col("debet_account_rk") == account_rk))
    turnover = account_turnover(own, ledger.accounts, ledger.rates, PERIOD_START, PERIOD_END)
    return history(mart_rows(ledger, turnover=turnover), account_rk)


def balance_asof(spark: SparkSession, root: str, day: dt.date | str = dt.date(2018, 2, 20)) -> DataFrame:
    """Each account's latest balance on or before day, NULL values included."""
    return latest_balances(mart_rows(Ledger(spark, root)), day)


def balance_step_inputs(spark: SparkSession, root: str, day: dt.date | str = dt.date(2018, 1, 2)) -> DataFrame:
    """The joined inputs of one balance day: valid accounts, yesterday's stored balance and
    the day's turnover."""
    day = as_date(day)
    ledger = Ledger(spark, root)
    before = day - dt.timedelta(days=1)
    stored = mart_rows(ledger, PERIOD_START, before) if before >= PERIOD_START else seeded_rows(ledger)
    return inputs_of_day(ledger.accounts, period_turnover_rows(ledger, day, day), stored, day)


def rows_loaded(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Rows a period load writes into each mart per date, 0 for dates with none."""
    ledger = Ledger(spark, root)
    counts = (
        period_turnover_rows(ledger, start, end).select(F.lit(TURNOVER_MART).alias("mart"), "on_date")
        .unionByName(period_balances(ledger, start, end).select(F.lit(BALANCE_MART).alias("mart"), "on_date"))
        .groupBy("mart", "on_date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = calendar(spark, start, end).select(
        F.explode(F.array(F.lit(TURNOVER_MART), F.lit(BALANCE_MART))).alias("mart"), "on_date"
    )
    return grid.join(counts, ["mart", "on_date"], "left").select(
        "mart", "on_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_loaded")
    )


PERIOD_TURNOVER_SQL = """
WITH legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk, credit_amount AS c, CAST(NULL AS DECIMAL(23,8)) AS d FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, debet_amount FROM ft_posting_f
), totals AS (
  SELECT on_date, account_rk, CAST(coalesce(sum(c), 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(coalesce(sum(d), 0) AS DECIMAL(23,8)) AS debet_amount
  FROM legs WHERE account_rk IS NOT NULL AND on_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
  GROUP BY ALL HAVING coalesce(sum(c), 0) <> 0 OR coalesce(sum(d), 0) <> 0
), cur AS (
  SELECT t.*, (SELECT a.currency_rk FROM md_account_d a WHERE a.account_rk = t.account_rk
      AND t.on_date BETWEEN a.data_actual_date AND coalesce(a.data_actual_end_date, DATE '9999-12-31')) AS currency_rk
  FROM totals t
), priced AS (
  SELECT c.*, CAST(coalesce((SELECT max(r.reduced_course) FROM md_exchange_rate_d r
      WHERE r.currency_rk = c.currency_rk AND r.data_actual_date = (
        SELECT max(r2.data_actual_date) FROM md_exchange_rate_d r2
        WHERE r2.currency_rk = c.currency_rk AND r2.data_actual_date <= c.on_date)), 1) AS DECIMAL(14,8)) AS rate
  FROM cur c
)
SELECT on_date, account_rk, credit_amount, CAST(credit_amount * rate AS DECIMAL(23,8)) AS credit_amount_rub,
       debet_amount, CAST(debet_amount * rate AS DECIMAL(23,8)) AS debet_amount_rub
FROM priced
"""

# The same statement restricted to one business date.
DAILY_TURNOVER_SQL = PERIOD_TURNOVER_SQL.replace("DATE '2018-01-01' AND DATE '2018-03-31'", "DATE '2018-01-31' AND DATE '2018-01-31'")

OPENING_BALANCE_SQL = """
SELECT b.on_date, b.account_rk, b.balance_out, CAST(b.balance_out * coalesce(r.reduced_course, 1) AS DECIMAL(23,8)) AS balance_out_rub
FROM ft_balance_f b
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = b.currency_rk
  AND DATE '2017-12-31' BETWEEN r.data_actual_date AND r.data_actual_end_date
"""


# The period's balances: previous day plus signed turnover, restarting after a missing day
# or a day of unknown type; the first day continues from the seed.
RUNNING_BALANCE_SQL = """
WITH t AS ({turnover}),
seed AS ({opening}),
spine AS (
  SELECT CAST(d AS DATE) AS on_date, a.account_rk, a.char_type
  FROM md_account_d a, range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) r(d)
  WHERE a.data_actual_end_date IS NOT NULL AND CAST(d AS DATE) BETWEEN a.data_actual_date AND a.data_actual_end_date
),
x AS (
  SELECT s.on_date, s.account_rk, s.char_type, coalesce(s.char_type IN ('А', 'П'), false) AS known,
    coalesce(t.debet_amount, 0) AS d, coalesce(t.credit_amount, 0) AS c,
    coalesce(t.debet_amount_rub, 0) AS dr, coalesce(t.credit_amount_rub, 0) AS cr,
    coalesce(p.balance_out, 0) AS pb, coalesce(p.balance_out_rub, 0) AS pbr
  FROM spine s
  LEFT JOIN t ON t.on_date = s.on_date AND t.account_rk = s.account_rk
  LEFT JOIN seed p ON p.account_rk = s.account_rk AND p.on_date = DATE '2017-12-31' AND s.on_date = DATE '2018-01-01'
),
y AS (
  SELECT *, lag(on_date) OVER w AS pd, lag(known) OVER w AS pk
  FROM x WINDOW w AS (PARTITION BY account_rk ORDER BY on_date)
),
z AS (
  SELECT *, sum(CASE WHEN pd IS NULL OR pd <> on_date - 1 OR NOT pk THEN 1 ELSE 0 END)
    OVER (PARTITION BY account_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS run
  FROM y
)
SELECT on_date, account_rk,
  CASE WHEN known THEN CAST(sum(CASE char_type WHEN 'А' THEN d - c ELSE c - d END + pb)
    OVER (PARTITION BY account_rk, run ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(23,8)) END AS balance_out,
  CASE WHEN known THEN CAST(sum(CASE char_type WHEN 'А' THEN dr - cr ELSE cr - dr END + pbr)
    OVER (PARTITION BY account_rk, run ORDER BY on_date ROWS UNBOUNDED PRECEDING) AS DECIMAL(23,8)) END AS balance_out_rub
FROM z
""".format(turnover=PERIOD_TURNOVER_SQL, opening=OPENING_BALANCE_SQL)

# A period load leaves exactly the running balances in the balance mart.
PERIOD_BACKFILL_SQL = RUNNING_BALANCE_SQL

DAILY_BALANCE_SQL = f"SELECT * FROM ({RUNNING_BALANCE_SQL}) WHERE on_date = DATE '2018-01-01'"

# The whole mart: seed rows outside the period plus the period's balances.
_MART_SQL = f"""
SELECT * FROM ({OPENING_BALANCE_SQL}) WHERE on_date NOT BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'
UNION ALL
SELECT * FROM ({RUNNING_BALANCE_SQL})
"""

BALANCE_LISTING_SQL = f"SELECT * FROM ({_MART_SQL}) ORDER BY on_date, account_rk"

ACCOUNT_HISTORY_SQL = f"SELECT * FROM ({_MART_SQL}) WHERE account_rk = 101 ORDER BY on_date"

BALANCE_ASOF_SQL = f"""
SELECT account_rk, on_date AS of_date, balance_out, balance_out_rub FROM (
  SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS rn
  FROM ({_MART_SQL}) WHERE on_date <= DATE '2018-02-20'
) WHERE rn = 1
"""

ROWS_LOADED_SQL = f"""
WITH t AS ({PERIOD_TURNOVER_SQL}), b AS ({RUNNING_BALANCE_SQL}),
days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) r(d))
SELECT 'dm_account_turnover_f' AS mart, on_date, (SELECT count(*) FROM t WHERE t.on_date = days.on_date) AS rows_loaded FROM days
UNION ALL
SELECT 'dm_account_balance_f', on_date, (SELECT count(*) FROM b WHERE b.on_date = days.on_date) FROM days
"""

BALANCE_STEP_INPUTS_SQL = f"""
WITH t AS ({PERIOD_TURNOVER_SQL}), b AS ({RUNNING_BALANCE_SQL})
SELECT DATE '2018-01-02' AS on_date, a.account_rk, a.char_type,
  CAST(coalesce(p.balance_out, 0) AS DECIMAL(23,8)) AS prev_balance_out,
  CAST(coalesce(p.balance_out_rub, 0) AS DECIMAL(23,8)) AS prev_balance_out_rub,
  CAST(coalesce(t.credit_amount, 0) AS DECIMAL(23,8)) AS credit_amount,
  CAST(coalesce(t.credit_amount_rub, 0) AS DECIMAL(23,8)) AS credit_amount_rub,
  CAST(coalesce(t.debet_amount, 0) AS DECIMAL(23,8)) AS debet_amount,
  CAST(coalesce(t.debet_amount_rub, 0) AS DECIMAL(23,8)) AS debet_amount_rub
FROM md_account_d a
LEFT JOIN b p ON p.account_rk = a.account_rk AND p.on_date = DATE '2018-01-01'
LEFT JOIN t ON t.account_rk = a.account_rk AND t.on_date = DATE '2018-01-02'
WHERE DATE '2018-01-02' BETWEEN a.data_actual_date AND a.data_actual_end_date
"""
