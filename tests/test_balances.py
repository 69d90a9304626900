"""Balances and the reports built on them, checked against the day-by-day oracle."""

import datetime as dt

import pytest

from saldo.operators.balance import running_balance
from saldo.queries import loads, reports
from saldo.sources.schemas import BALANCE, TURNOVER
from saldo.sources.tables import Ledger
from tests.day_by_day import marts
from tests.golden import write_ledger
from tests.oracle import diff

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def oracle(data_dir):
    return marts(f"{data_dir}/{FOLDER}")


def check(df, con, sql):
    extra, missing = diff(df.collect(), con.sql(sql).fetchall())
    assert not extra and not missing, f"extra={extra} missing={missing}"


def test_running_balance(spark, data_dir, oracle):
    df = loads.running_balance(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, "SELECT * FROM bal WHERE on_date >= DATE '2018-01-01'")


def test_period_backfill_writes_the_same_rows(spark, data_dir, oracle):
    df = loads.period_backfill(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, "SELECT * FROM bal WHERE on_date >= DATE '2018-01-01'")


def test_daily_balance_first_day(spark, data_dir, oracle):
    df = loads.daily_balance(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, "SELECT * FROM bal WHERE on_date = DATE '2018-01-01'")


def test_daily_balance_later_day(spark, data_dir, oracle):
    df = loads.daily_balance(spark, f"{data_dir}/{FOLDER}", dt.date(2018, 1, 5))
    check(df, oracle, "SELECT * FROM bal WHERE on_date = DATE '2018-01-05'")


def test_balance_listing_is_whole_mart_in_order(spark, data_dir, oracle):
    rows = loads.balance_listing(spark, f"{data_dir}/{FOLDER}").collect()
    keys = [(r.on_date, r.account_rk) for r in rows]
    assert keys == sorted(keys)
    extra, missing = diff(rows, oracle.sql("SELECT * FROM bal").fetchall())
    assert not extra and not missing


def test_account_history(spark, data_dir, oracle):
    df = loads.account_history(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, "SELECT * FROM bal WHERE account_rk = 101")


def test_balance_asof(spark, data_dir, oracle):
    df = loads.balance_asof(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        SELECT account_rk, on_date, balance_out, balance_out_rub FROM (
          SELECT *, row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) AS rn
          FROM bal WHERE on_date <= DATE '2018-02-20') WHERE rn = 1""")


def test_balance_step_inputs(spark, data_dir, oracle):
    df = loads.balance_step_inputs(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        SELECT DATE '2018-01-02', a.account_rk, a.char_type,
          CAST(coalesce(p.balance_out, 0) AS DECIMAL(23,8)), CAST(coalesce(p.balance_out_rub, 0) AS DECIMAL(23,8)),
          CAST(coalesce(t.credit_amount, 0) AS DECIMAL(23,8)), CAST(coalesce(t.credit_amount_rub, 0) AS DECIMAL(23,8)),
          CAST(coalesce(t.debet_amount, 0) AS DECIMAL(23,8)), CAST(coalesce(t.debet_amount_rub, 0) AS DECIMAL(23,8))
        FROM md_account_d a
        LEFT JOIN bal p ON p.account_rk = a.account_rk AND p.on_date = DATE '2018-01-01'
        LEFT JOIN turnover t ON t.account_rk = a.account_rk AND t.on_date = DATE '2018-01-02'
        WHERE DATE '2018-01-02' BETWEEN a.data_actual_date AND a.data_actual_end_date""")


def test_rows_loaded(spark, data_dir, oracle):
    df = loads.rows_loaded(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        WITH days AS (SELECT CAST(d AS DATE) AS on_date FROM range(DATE '2018-01-01', DATE '2018-04-01', INTERVAL 1 DAY) t(d))
        SELECT 'dm_account_turnover_f', on_date, (SELECT count(*) FROM turnover t WHERE t.on_date = days.on_date) FROM days
        UNION ALL
        SELECT 'dm_account_balance_f', on_date, (SELECT count(*) FROM bal b WHERE b.on_date = days.on_date) FROM days""")


def test_account_statement(spark, data_dir, oracle):
    df = reports.account_statement(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        SELECT b.on_date, b.account_rk, a.char_type, p.balance_out,
          CAST(coalesce(t.debet_amount, 0) AS DECIMAL(23,8)), CAST(coalesce(t.credit_amount, 0) AS DECIMAL(23,8)), b.balance_out
        FROM bal b
        JOIN md_account_d a ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
        LEFT JOIN bal p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
        LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
        WHERE b.on_date >= DATE '2018-01-01'""")


def test_account_balance_stats(spark, data_dir, oracle):
    df = reports.account_balance_stats(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        SELECT account_rk, count(*), count(*) FILTER (WHERE balance_out IS NULL), min(balance_out), max(balance_out),
          CAST(avg(balance_out) AS DOUBLE), stddev_samp(CAST(balance_out AS DOUBLE))
        FROM bal WHERE on_date >= DATE '2018-01-01' GROUP BY ALL""")


def test_red_balances(spark, data_dir, oracle):
    df = reports.red_balances(spark, f"{data_dir}/{FOLDER}")
    got = {(r.on_date, r.account_rk): r.streak for r in df.collect()}
    neg = {(d, k) for d, k in oracle.sql(
        "SELECT on_date, account_rk FROM bal WHERE on_date >= DATE '2018-01-01' AND balance_out < 0").fetchall()}
    assert set(got) == neg
    for (d, k), streak in got.items():
        n = 0
        while (d - dt.timedelta(days=n), k) in neg:
            n += 1
        assert streak == n


def test_trial_balance(spark, data_dir, oracle):
    df = reports.trial_balance(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        WITH acc AS (
          SELECT account_rk FROM bal WHERE on_date = DATE '2017-12-31' OR on_date >= DATE '2018-01-01'
          UNION SELECT account_rk FROM turnover)
        SELECT acc.account_rk,
          (SELECT balance_out FROM bal b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2017-12-31'),
          (SELECT coalesce(sum(debet_amount), 0) FROM turnover t WHERE t.account_rk = acc.account_rk),
          (SELECT coalesce(sum(credit_amount), 0) FROM turnover t WHERE t.account_rk = acc.account_rk),
          (SELECT coalesce(sum(debet_amount_rub), 0) FROM turnover t WHERE t.account_rk = acc.account_rk),
          (SELECT coalesce(sum(credit_amount_rub), 0) FROM turnover t WHERE t.account_rk = acc.account_rk),
          (SELECT balance_out FROM bal b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2018-03-31'),
          (SELECT balance_out_rub FROM bal b WHERE b.account_rk = acc.account_rk AND b.on_date = DATE '2018-03-31')
        FROM acc""")


def test_currency_position(spark, data_dir, oracle):
    df = reports.currency_position(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        WITH x AS (
          SELECT b.on_date, a.currency_rk, a.char_type, b.balance_out FROM bal b
          JOIN md_account_d a ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
          WHERE b.on_date >= DATE '2018-01-01' AND b.balance_out IS NOT NULL AND a.currency_rk IS DISTINCT FROM 643
        ), g AS (
          SELECT on_date, currency_rk, coalesce(sum(balance_out) FILTER (WHERE char_type = 'А'), 0) AS assets,
                 coalesce(sum(balance_out) FILTER (WHERE char_type = 'П'), 0) AS liabilities
          FROM x GROUP BY ALL
        ), r AS (
          SELECT g.*, (SELECT max(er.reduced_course) FROM md_exchange_rate_d er WHERE er.currency_rk = g.currency_rk
             AND er.data_actual_date = (SELECT max(e2.data_actual_date) FROM md_exchange_rate_d e2
                 WHERE e2.currency_rk = g.currency_rk AND e2.data_actual_date <= g.on_date)) AS rate FROM g
        )
        SELECT on_date, currency_rk, assets, liabilities, assets - liabilities,
          CAST((assets - liabilities) * coalesce(rate, 1) AS DECIMAL(38,8)) FROM r""")


def test_balance_rollforward(spark, data_dir, oracle):
    df = reports.balance_rollforward(spark, f"{data_dir}/{FOLDER}")
    check(df, oracle, """
        WITH b AS (
          SELECT b.on_date, b.account_rk, b.balance_out, a.char_type,
            coalesce(t.debet_amount, 0) AS d, coalesce(t.credit_amount, 0) AS c,
            p.balance_out AS prev, p.on_date IS NOT NULL AS has_prev
          FROM bal b
          JOIN md_account_d a ON a.account_rk = b.account_rk AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
          LEFT JOIN bal p ON p.account_rk = b.account_rk AND p.on_date = b.on_date - 1
          LEFT JOIN turnover t ON t.account_rk = b.account_rk AND t.on_date = b.on_date
          WHERE b.on_date >= DATE '2018-01-01'
        ), f AS (SELECT account_rk, min(on_date) AS first_day FROM b GROUP BY ALL),
        g AS (
          SELECT b.account_rk,
            max(CASE WHEN b.on_date = f.first_day AND f.first_day = DATE '2018-01-01' THEN b.prev END) AS opening_balance,
            coalesce(sum(CASE b.char_type WHEN 'А' THEN b.d - b.c WHEN 'П' THEN b.c - b.d END), 0) AS signed_turnover,
            max(CASE WHEN b.on_date = DATE '2018-03-31' THEN b.balance_out END) AS closing_balance,
            count(*) FILTER (WHERE b.on_date > f.first_day AND b.prev IS NULL) AS n_breaks
          FROM b JOIN f USING (account_rk) GROUP BY ALL
        )
        SELECT account_rk, opening_balance, signed_turnover, coalesce(opening_balance, 0) + signed_turnover,
          closing_balance, closing_balance - (coalesce(opening_balance, 0) + signed_turnover), n_breaks
        FROM g""")


def test_balances_without_turnover_are_rolled_in_many_tasks(spark, tmp_root):
    ledger = Ledger(spark, write_ledger(spark, f"{tmp_root}/src"))
    turnover, stored = spark.createDataFrame([], TURNOVER), spark.createDataFrame([], BALANCE)
    rows = running_balance(ledger.accounts, turnover, stored, "2018-01-01", "2018-03-31", spread=True)
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
