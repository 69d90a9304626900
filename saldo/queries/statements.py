"""Statements on stored balances, and the effect of repaired account types on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.functions.types import ASSET, BALANCE_MART, LIABILITY, MONEY_SUM
from saldo.operators.account_types import CHART_ROWS, ledger_code, repair_types
from saldo.operators.balance import running_balance as roll
from saldo.operators.bounded import broadcast_if_small
from saldo.plans.loads import backfill, seed_balance
from saldo.queries.loads import BALANCE_LISTING_SQL, RUNNING_BALANCE_SQL, fresh_warehouse, period_turnover_rows, seeded_rows
from saldo.queries.period import MONTHS, PERIOD_END, PERIOD_START, SEED_DATE
from saldo.sources.tables import Ledger
from saldo.sources.workspace import new_workspace, stage

LEVELS = ["chapter", "section_number", "ledger_account"]


def sheet(balances: DataFrame, accounts: DataFrame, chart: DataFrame) -> DataFrame:
    """Assets and liabilities in roubles of each date in `balances`: by ledger account, section
    and chapter of the chart, and in total. Each level adds up to the total.

    An account's type and number are those of its latest version that began by the date. The
    balances are summed by ledger account once; all subtotals come from those few rows.
    """
    versions = accounts.select(F.col("account_rk").alias("_account"), "data_actual_date", "char_type", "account_number")
    begun = (F.col("account_rk") == F.col("_account")) & (F.col("data_actual_date") <= F.col("on_date"))
    latest = F.max_by(F.struct("char_type", ledger_code(F.col("account_number")).alias("_code")), "data_actual_date")
    rows = balances.join(versions, begun, "left").groupBy("on_date", "account_rk").agg(F.first("balance_out_rub").alias("rub"), latest.alias("version"))
    codes = broadcast_if_small(chart.select(*LEVELS), CHART_ROWS)
    kind = F.when(F.col("version.char_type").isin(ASSET, LIABILITY), F.col("version.char_type")).otherwise("")
    sums = [F.sum(F.when(kind == k, F.col("rub"))).alias(n) for n, k in (("assets_rub", ASSET), ("liabilities_rub", LIABILITY), ("other_rub", ""))]
    by_ledger = rows.join(codes, F.col("version._code") == F.col("ledger_account"), "left").groupBy("on_date", *LEVELS).agg(F.count(F.lit(1)).alias("n_accounts"), *sums)

    level = F.when(F.grouping("chapter") == 1, "total").when(F.grouping("section_number") == 1, "chapter").when(F.grouping("ledger_account") == 1, "section")
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("assets_rub", "liabilities_rub", "other_rub")]
    sets = [["on_date", *LEVELS[:n]] for n in range(len(LEVELS), -1, -1)]
    found = by_ledger.groupingSets(sets, "on_date", *LEVELS).agg(level.alias("level"), F.sum("n_accounts").alias("n_accounts"), *totals)
    return found.select("on_date", F.coalesce("level", F.lit("ledger")).alias("level"), *LEVELS, "n_accounts", "assets_rub", "liabilities_rub", "other_rub")


def balance_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Seed and load the marts, then draw up the sheet of the seed date and every month end
    from the stored balances."""
    ledger, wh = Ledger(spark, root), fresh_warehouse(spark, "balance-sheet")
    seed_balance(wh, ledger, SEED_DATE)
    backfill(wh, ledger, PERIOD_START, PERIOD_END)
    days: list[dt.date] = [SEED_DATE, *[last for _, last in MONTHS]]
    return sheet(wh.marts.read(BALANCE_MART).where(F.col("on_date").isin(days)), ledger.accounts, ledger.ledger_accounts)


def account_type_repair(spark: SparkSession, root: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Write the account versions with repaired types to a table of their own, and return every
    account-day whose balance changes with them; nulls equal nulls."""
    ledger, path = Ledger(spark, root), f"{new_workspace(spark, 'account-types')}/accounts"
    repair_types(ledger.accounts, ledger.ledger_accounts).write.parquet(path)
    turnover, seeded = stage(period_turnover_rows(ledger, start, end)), stage(seeded_rows(ledger))

    def balances(accounts: DataFrame, kind: str, prefix: str) -> DataFrame:
        rows = roll(accounts, turnover, seeded, start, end, ("char_type",))
        return rows.select("on_date", "account_rk", F.col("char_type").alias(kind), F.col("balance_out").alias(f"{prefix}_balance"), F.col("balance_out_rub").alias(f"{prefix}_balance_rub"))

    both = balances(ledger.accounts, "char_type", "old").join(balances(spark.read.parquet(path), "repaired_type", "new"), ["on_date", "account_rk"])
    same = F.col("old_balance").eqNullSafe(F.col("new_balance")) & F.col("old_balance_rub").eqNullSafe(F.col("new_balance_rub"))
    return both.where(~same).select("on_date", "account_rk", "char_type", "repaired_type", "old_balance", "old_balance_rub", "new_balance", "new_balance_rub")


BALANCE_SHEET_SQL = f"""
WITH b AS (SELECT * FROM ({BALANCE_LISTING_SQL}) WHERE on_date IN (DATE '2017-12-31', DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31')),
v AS (
  SELECT b.on_date, b.balance_out_rub AS rub,
    (SELECT a.char_type FROM md_account_d a WHERE a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date ORDER BY a.data_actual_date DESC LIMIT 1) AS char_type,
    (SELECT a.account_number FROM md_account_d a WHERE a.account_rk = b.account_rk AND a.data_actual_date <= b.on_date ORDER BY a.data_actual_date DESC LIMIT 1) AS account_number
  FROM b
),
c AS (SELECT v.*, l.chapter, l.section_number, l.ledger_account FROM v LEFT JOIN md_ledger_account_s l ON l.ledger_account = left(trim(v.account_number), 5)),
s AS (
  SELECT *, CASE WHEN char_type = 'А' THEN rub END AS a, CASE WHEN char_type = 'П' THEN rub END AS p,
    CASE WHEN coalesce(char_type NOT IN ('А', 'П'), true) THEN rub END AS o FROM c
),
u AS (
  SELECT on_date, 'ledger' AS level, chapter, section_number, ledger_account, a, p, o FROM s UNION ALL
  SELECT on_date, 'section', chapter, section_number, NULL, a, p, o FROM s UNION ALL
  SELECT on_date, 'chapter', chapter, NULL, NULL, a, p, o FROM s UNION ALL
  SELECT on_date, 'total', NULL, NULL, NULL, a, p, o FROM s
)
SELECT on_date, level, chapter, section_number, ledger_account, count(*) AS n_accounts,
  coalesce(sum(a), 0) AS assets_rub, coalesce(sum(p), 0) AS liabilities_rub, coalesce(sum(o), 0) AS other_rub
FROM u GROUP BY ALL
"""

_REPAIRED_SQL = """(
  SELECT a.* REPLACE (CASE WHEN a.char_type IN ('А', 'П') THEN a.char_type ELSE coalesce(l.characteristic, a.char_type) END AS char_type)
  FROM md_account_d a LEFT JOIN md_ledger_account_s l ON l.ledger_account = left(trim(a.account_number), 5))"""

ACCOUNT_TYPE_REPAIR_SQL = f"""
WITH r AS {_REPAIRED_SQL},
old AS ({RUNNING_BALANCE_SQL}),
new AS ({RUNNING_BALANCE_SQL.replace("FROM md_account_d a, range", "FROM r a, range")})
SELECT o.on_date, o.account_rk, a.char_type, r.char_type AS repaired_type, o.balance_out AS old_balance, o.balance_out_rub AS old_balance_rub,
  n.balance_out AS new_balance, n.balance_out_rub AS new_balance_rub
FROM old o JOIN new n USING (on_date, account_rk)
JOIN md_account_d a ON a.account_rk = o.account_rk AND o.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
JOIN r ON r.account_rk = a.account_rk AND r.data_actual_date = a.data_actual_date
WHERE o.balance_out IS DISTINCT FROM n.balance_out OR o.balance_out_rub IS DISTINCT FROM n.balance_out_rub
"""
