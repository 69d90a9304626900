"""Approximate counts and quantiles within their bounds, repeatable samples, and anomaly
flags that find planted outliers."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from saldo.queries import monitoring
from saldo.queries.monitoring import anomaly_flags

FOLDERS = ["sf0.001", "odd"]


def test_approx_active_accounts_within_five_percent(spark, data_dir):
    for folder in FOLDERS:
        root = f"{data_dir}/{folder}"
        exact = dict(duckdb.sql(f"""
            SELECT oper_date, count(DISTINCT a) FROM (
              SELECT oper_date, credit_account_rk AS a FROM '{root}/ft_posting_f.parquet'
              UNION ALL SELECT oper_date, debet_account_rk FROM '{root}/ft_posting_f.parquet') GROUP BY ALL""").fetchall())
        got = {r.on_date: r.approx_accounts for r in monitoring.approx_active_accounts(spark, root).collect()}
        assert set(got) == set(exact)
        for d, n in exact.items():
            assert (got[d] == n) if n < 20 else abs(got[d] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    values = {}
    for d, v in duckdb.sql(f"""SELECT oper_date, debet_amount FROM '{root}/ft_posting_f.parquet'
            WHERE debet_amount IS NOT NULL AND oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31'""").fetchall():
        values.setdefault(d, []).append(v)
    rows = monitoring.approx_amount_quantiles(spark, root).collect()
    assert {r.on_date for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.on_date])
        n = len(xs)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if float(x) == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_drawn_from_the_input(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = monitoring.sampled_posting_audit(spark, root).collect()
    b = monitoring.sampled_posting_audit(spark, root).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    per_day = {}
    for r in a:
        per_day[r.oper_date] = per_day.get(r.oper_date, 0) + 1
    totals = dict(duckdb.sql(f"""SELECT oper_date, count(*) FROM '{root}/ft_posting_f.parquet'
        WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' GROUP BY ALL""").fetchall())
    for d, n in totals.items():
        assert abs(per_day.get(d, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2


def test_anomaly_flags_find_planted_outliers(spark):
    # Invented turnover: steady accounts with two planted spikes and one planted drop.
    day0 = dt.date(2018, 1, 1)
    rows = []
    for k in range(1, 6):
        for i in range(30):
            v = Decimal(1000 * k + (i % 7) * 10)
            if (k, i) == (2, 10):
                v = Decimal(900000)
            if (k, i) == (4, 20):
                v = Decimal(5)
            if (k, i) == (5, 3):
                v = Decimal(2500000)
            rows.append((day0 + dt.timedelta(days=i), k, v, v, v, v))
    t = spark.createDataFrame(rows, "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    flagged = {(r.account_rk, (r.on_date - day0).days, r.direction) for r in anomaly_flags(t).collect()}
    assert flagged == {(2, 10, "high"), (4, 20, "low"), (5, 3, "high")}


def test_anomaly_flags_learn_quiet_weekends(spark):
    # Invented turnover: an account busy on weekdays and quiet at weekends, with one
    # planted weekend spike at weekday level.
    day0 = dt.date(2018, 1, 1)
    rows = []
    for i in range(70):
        day = day0 + dt.timedelta(days=i)
        weekend = day.weekday() >= 5
        v = Decimal(20 + i % 3) if weekend else Decimal(10000 + (i % 5) * 100)
        if i == 34:
            v = Decimal(10000)
        rows.append((day, 9, v, v, v, v))
    t = spark.createDataFrame(rows, "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    flagged = [(r.on_date - day0).days for r in anomaly_flags(t).collect()]
    assert (day0 + dt.timedelta(days=34)).weekday() >= 5
    assert flagged == [34]


def test_anomaly_flags_judge_short_histories(spark):
    # Invented turnover: steady accounts, one of three days with a spike, one of a single day
    # far above its peers, and one of a single ordinary day.
    day0, schema = dt.date(2018, 1, 1), "on_date date, account_rk bigint, credit_amount_rub decimal(23,8), debet_amount_rub decimal(23,8)"
    rows = [(day0 + dt.timedelta(days=i), k, Decimal(90 + 7 * ((i + k) % 4)), Decimal(0)) for k in range(10, 30) for i in range(12)]
    rows += [(day0 + dt.timedelta(days=i), 1, Decimal(v), Decimal(0)) for i, v in enumerate([100, 98, 900000])]
    rows += [(day0, 2, Decimal(5000000), Decimal(0)), (day0, 3, Decimal(101), Decimal(0))]
    flagged = {(r.account_rk, (r.on_date - day0).days, r.pattern) for r in anomaly_flags(spark.createDataFrame(rows, schema)).collect()}
    assert flagged == {(1, 2, "own level"), (2, 0, "peers")}


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    def drawn(split):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return sorted(map(str, monitoring.sampled_posting_audit(spark, f"{data_dir}/sf0.001").collect()))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)

    assert drawn("128m") == drawn("64k") != []


def test_monthly_active_accounts_from_merged_sketches(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(duckdb.sql(f"""
        SELECT CAST(date_trunc('month', oper_date) AS DATE), count(DISTINCT a) FROM (
          SELECT oper_date, credit_account_rk AS a FROM '{root}/ft_posting_f.parquet'
          UNION ALL SELECT oper_date, debet_account_rk FROM '{root}/ft_posting_f.parquet')
        WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-03-31' GROUP BY ALL""").fetchall())
    got = {r.month_start: r.approx_accounts for r in monitoring.approx_monthly_active_accounts(spark, root).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
