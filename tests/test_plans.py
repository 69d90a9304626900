"""Physical plan checks: no Python UDFs or Cartesian products, postings scanned once per
turnover, rates broadcast, windows partitioned, top-k limited before the shuffle."""

import contextlib
import importlib
import inspect
import io
import pkgutil
from decimal import Decimal

import pytest

import saldo.queries
from saldo.operators.turnover import account_turnover
from saldo.sources.tables import Ledger

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "No Partition Defined"]
# Queries that write before returning; their plans are checked through the pure ones.
WRITING = {"daily_turnover", "period_turnover", "opening_balance", "daily_balance", "period_backfill", "posting_validation"}


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def pure_queries():
    found = []
    for info in pkgutil.iter_modules(saldo.queries.__path__):
        mod = importlib.import_module(f"saldo.queries.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "root"] and name not in WRITING:
                found.append((name, fn))
    return sorted(found)


@pytest.mark.parametrize("name,fn", pure_queries(), ids=[n for n, _ in pure_queries()])
def test_plan_has_no_slow_or_quadratic_operators(spark, data_dir, name, fn):
    text = plan(fn(spark, f"{data_dir}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}"


def test_turnover_scans_postings_once_and_broadcasts_rates(spark, data_dir):
    ledger = Ledger(spark, f"{data_dir}/sf0.001")
    text = plan(account_turnover(ledger.postings, ledger.accounts, ledger.rates, "2018-01-01", "2018-03-31"))
    assert text.count("ft_posting_f.parquet") == 1
    assert "BroadcastExchange" in text
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in text


def test_orphan_turnover_neither_sorts_nor_groups_turnover_with_a_version(spark, data_dir):
    from saldo.queries.quality import orphan_turnover

    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(orphan_turnover(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in text
    assert "LeftAnti" in text


def test_top_k_is_limited_per_task_before_the_shuffle(spark, data_dir):
    from saldo.queries.reports import top_accounts_by_turnover

    assert "WindowGroupLimit" in plan(top_accounts_by_turnover(spark, f"{data_dir}/sf0.001"))


def test_account_history_filters_below_the_balance_windows(spark, data_dir):
    from saldo.queries.loads import account_history

    text = plan(account_history(spark, f"{data_dir}/sf0.001"), "extended")
    physical = text.split("== Physical Plan ==")[1]
    assert "EqualTo(account_rk,101)" in physical


def test_balance_roll_shuffles_versions_not_the_spine(spark, data_dir):
    import re

    from saldo.queries.loads import running_balance

    text = plan(running_balance(spark, f"{data_dir}/sf0.001"))
    by_account = re.findall(r"hashpartitioning\(account_rk#\d+L, \d+\), (\w+)", text)
    # Versions, turnover and boundary balances are each hashed by account once; the
    # windows need no further shuffle, and the day spine is generated after the shuffle.
    assert by_account == ["REPARTITION_BY_COL"] * 3
    lines = text.splitlines()
    union = next(i for i, line in enumerate(lines) if "Union" in line)
    first_child = lines[union + 1 : union + 4]
    assert any("Generate" in line for line in first_child)


def test_balance_roll_sorts_days_only_and_passes_them_twice(spark, data_dir):
    from saldo.queries.loads import running_balance

    text = plan(running_balance(spark, f"{data_dir}/sf0.001"), "simple")
    # Turnover meets its account before the versions are expanded to days, so the rows that
    # are sorted and windowed are the balance rows and no others.
    windows = [line for line in text.splitlines() if "- Window " in line and "on_date" in line]
    assert len(windows) == 2
    assert "collect_list" in text


def test_a_repeated_turnover_row_fails_the_roll_where_a_balance_needs_it(spark):
    import datetime as dt

    from saldo.operators.balance import running_balance
    from saldo.sources.schemas import BALANCE, TURNOVER

    def day(n):
        return dt.date(2018, 1, n)

    accounts = spark.createDataFrame(
        [(1, "А", 643, day(1), day(3))], "account_rk long, char_type string, currency_rk long, data_actual_date date, data_actual_end_date date"
    )
    row = {"account_rk": 1, "credit_amount": Decimal(1), "credit_amount_rub": Decimal(1), "debet_amount": Decimal(3), "debet_amount_rub": Decimal(3)}

    def roll(*days):
        turnover = spark.createDataFrame([{"on_date": day(n), **row} for n in days], TURNOVER)
        rows = running_balance(accounts, turnover, spark.createDataFrame([], BALANCE), day(1), day(5))
        return [int(r["balance_out"]) for r in rows.orderBy("on_date").collect()]

    assert roll(1, 3, 5, 5) == [2, 2, 4]
    with pytest.raises(Exception, match="repeated previous balance or turnover row"):
        roll(1, 3, 3)
