"""Stored marts: interrupted writes, replaced dates, reports on stored rows, and sketches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from saldo.plans.reporting import earliest_change
from saldo.queries.loads import account_history
from saldo.queries.monitoring import stored_account_sketches
from saldo.sources.schemas import BALANCE
from saldo.sources.tables import Ledger
from tests.golden import dec

D = dt.date


def balances(spark, rows):
    return spark.createDataFrame([(d, k, dec(v), dec(v)) for d, k, v in rows], BALANCE)


def test_stored_sketches_are_close_to_exact_counts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {r["on_date"]: (r["approx_day"], r["approx_30_days"]) for r in stored_account_sketches(spark, root).collect()}
    p = Ledger(spark, root).postings
    legs = p.select("oper_date", F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("a")).where("a is not null").distinct()
    by_day = {r["oper_date"]: set(r["a"]) for r in legs.groupBy("oper_date").agg(F.collect_set("a").alias("a")).collect()}
    days = [D(2018, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    assert sorted(found) == days
    for i, day in enumerate(days):
        exact = len(by_day.get(day, ())), len(set().union(*(by_day.get(d, set()) for d in days[max(0, i - 29) : i + 1])))
        for value, true in zip(found[day], exact, strict=True):
            assert abs(value - true) <= (0.05 * true if true >= 20 else 0)


def test_marts_are_stale_from_the_earliest_date_that_got_new_postings(spark):
    start, loaded = D(2018, 1, 1), D(2018, 1, 31)
    dated = [(D(2017, 12, 30), D(2018, 2, 1)), (D(2018, 1, 9), D(2018, 1, 31)), (D(2018, 1, 20), D(2018, 2, 9)), (D(2018, 1, 15), D(2018, 3, 1)), (D(2018, 2, 1), D(2018, 2, 1))]
    postings = spark.createDataFrame(dated, "oper_date date, arrived_on date")
    assert earliest_change(postings, start, loaded) == D(2018, 1, 15)
    assert earliest_change(postings, start, loaded, D(2018, 2, 28)) == D(2018, 1, 20)
    assert earliest_change(postings, start, D(2018, 3, 1)) is None
