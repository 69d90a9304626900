"""An independent balance oracle: the daily recurrence run one date at a time in DuckDB.

Each date's balances are inserted from the previous date's stored rows and that date's
turnover, exactly as a day-by-day load would do it, so it shares nothing with the
windowed one-pass roll it checks.
"""

from __future__ import annotations

import datetime as dt

import duckdb

from saldo.queries.loads import OPENING_BALANCE_SQL, PERIOD_TURNOVER_SQL
from saldo.sources.schemas import SOURCES

STEP = """
INSERT INTO bal
SELECT DATE '{d}', a.account_rk,
  CASE a.char_type
    WHEN 'А' THEN coalesce(p.balance_out, 0) + coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0)
    WHEN 'П' THEN coalesce(p.balance_out, 0) - coalesce(t.debet_amount, 0) + coalesce(t.credit_amount, 0) END,
  CASE a.char_type
    WHEN 'А' THEN coalesce(p.balance_out_rub, 0) + coalesce(t.debet_amount_rub, 0) - coalesce(t.credit_amount_rub, 0)
    WHEN 'П' THEN coalesce(p.balance_out_rub, 0) - coalesce(t.debet_amount_rub, 0) + coalesce(t.credit_amount_rub, 0) END
FROM md_account_d a
LEFT JOIN bal p ON p.account_rk = a.account_rk AND p.on_date = DATE '{d}' - 1
LEFT JOIN turnover t ON t.account_rk = a.account_rk AND t.on_date = DATE '{d}'
WHERE DATE '{d}' BETWEEN a.data_actual_date AND a.data_actual_end_date
"""


def marts(root: str, start=dt.date(2018, 1, 1), end=dt.date(2018, 3, 31)):
    """A DuckDB connection holding tables `turnover` and `bal` after seeding and loading."""
    con = duckdb.connect()
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    period = f"DATE '{start}' AND DATE '{end}'"
    con.execute("CREATE TABLE turnover AS " + PERIOD_TURNOVER_SQL.replace("DATE '2018-01-01' AND DATE '2018-03-31'", period))
    con.execute(
        "CREATE TABLE bal (on_date DATE, account_rk BIGINT, balance_out DECIMAL(23,8), balance_out_rub DECIMAL(23,8))"
    )
    con.execute("INSERT INTO bal " + OPENING_BALANCE_SQL)
    d = start
    while d <= end:
        con.execute(f"DELETE FROM bal WHERE on_date = DATE '{d}'")
        con.execute(STEP.format(d=d))
        d += dt.timedelta(days=1)
    return con
