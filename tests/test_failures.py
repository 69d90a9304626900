"""Failure, rerun and rounding cases on the hand-made ledger."""

import datetime as dt

import pytest

from saldo.functions.types import BALANCE_MART, TURNOVER_MART
from tests import golden
from tests.golden import  write_ledger

D = dt.date
SEED = D(2017, 12, 31)


def statuses(wh):
    return sorted((r.table_name, r.on_date, r.status) for r in wh.log.runs().collect())


def test_version_overlaps_match_pairwise_comparison(spark, tmp_root):
    # Invented versions: a chain with a long version covering two later ones, a touching
    # pair, an open-ended pair and an account without overlaps.
    accounts = [
        (1, golden.A, 643, D(2018, 1, 1), D(2018, 3, 1)),
        (1, golden.A, 643, D(2018, 1, 10), D(2018, 1, 20)),
        (1, golden.A, 643, D(2018, 2, 1), D(2018, 2, 5)),
        (2, golden.P, 643, D(2018, 1, 1), D(2018, 1, 31)),
        (2, golden.P, 643, D(2018, 1, 31), None),
        (2, golden.P, 643, D(2018, 3, 1), None),
        (3, golden.A, 643, D(2018, 1, 1), D(2018, 1, 31)),
        (3, golden.A, 643, D(2018, 2, 1), None),
    ]
    from saldo.queries.quality import account_version_overlaps

    src = write_ledger(spark, f"{tmp_root}/src", accounts=accounts)
    got = sorted(tuple(r) for r in account_version_overlaps(spark, src).collect())
    expected = []
    for i, (k, _, _, s1, e1) in enumerate(accounts):
        for k2, _, _, s2, e2 in accounts[i + 1:]:
            far = D(9999, 12, 31)
            if k == k2 and max(s1, s2) <= min(e1 or far, e2 or far):
                to = None if e1 is None and e2 is None else min(e1 or far, e2 or far)
                expected.append((k, min(s1, s2), max(s1, s2), max(s1, s2), to))
    assert got == sorted(expected)


def test_mart_key_check_finds_days_covered_twice(spark, tmp_root):
    from saldo.queries.quality import mart_key_check

    accounts = golden.ACCOUNTS + [(1, golden.A, 643, D(2018, 3, 30), D(2018, 4, 30)), (2, golden.P, 840, D(2018, 2, 1), None)]
    src = write_ledger(spark, f"{tmp_root}/src", accounts=accounts)
    rows = sorted((r.mart, r.on_date, r.account_rk, r.n_rows) for r in mart_key_check(spark, src).collect())
    balance = [(BALANCE_MART, D(2018, 3, d), 1, 2) for d in (30, 31)]
    turnover = [r for r in rows if r[0] == TURNOVER_MART]
    assert [r for r in rows if r[0] == BALANCE_MART] == balance
    assert turnover == []


def test_rolling_from_a_repeated_opening_balance_fails(spark, tmp_root):
    from saldo.queries.loads import running_balance

    rates = golden.RATES + [(840, "60", D(2017, 12, 31), D(2018, 1, 5))]
    src = write_ledger(spark, f"{tmp_root}/src", rates=rates)
    with pytest.raises(Exception, match="repeated previous balance"):
        running_balance(spark, src, D(2018, 1, 1), D(2018, 1, 3)).collect()
