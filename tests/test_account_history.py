"""Account versions from extracts, and balances kept as reported. All accounts are made up for the tests."""

import datetime as dt

import pytest

from saldo.functions.types import OPEN_END
from saldo.operators.account_types import repair_types
from saldo.plans.account_versions import AccountVersions
from saldo.sources.schemas import ACCOUNTS, LEDGER_ACCOUNTS

DAYS = [dt.date(2018, 1, d) for d in range(1, 6)]
EXTRACT = "on_date date, account_rk long, account_number string, char_type string, currency_rk long, currency_code string"


def extract(spark, day, accounts):
    return spark.createDataFrame([(day, rk, None, kind, 643, "643") for rk, kind in accounts.items()], EXTRACT)


def versions(table):
    return sorted((r.account_rk, r.data_actual_date.day, r.data_actual_end_date, r.char_type) for r in table.read().collect())


def test_extracts_close_and_open_versions(spark, tmp_root):
    table = AccountVersions(spark, tmp_root)
    table.apply(extract(spark, DAYS[0], {1: "A", 2: None}), DAYS[0])
    table.apply(extract(spark, DAYS[1], {1: "A", 2: None, 3: "P"}), DAYS[1])
    table.apply(extract(spark, DAYS[2], {1: "a", 3: "P"}), DAYS[2])
    expected = [(1, 1, DAYS[1], "A"), (1, 3, OPEN_END, "a"), (2, 1, DAYS[1], None), (3, 2, OPEN_END, "P")]
    assert versions(table) == expected
    # The latest extract again, then a corrected one in its place.
    table.apply(extract(spark, DAYS[2], {1: "a", 3: "P"}), DAYS[2])
    assert versions(AccountVersions(spark, tmp_root)) == expected
    table.apply(extract(spark, DAYS[2], {1: "A", 2: None, 3: "P"}), DAYS[2])
    assert versions(table) == [(1, 1, OPEN_END, "A"), (2, 1, OPEN_END, None), (3, 2, OPEN_END, "P")]
    # Account 2 returns after a day away: a version of its own, though nothing changed.
    table.apply(extract(spark, DAYS[3], {1: "A"}), DAYS[3])
    table.apply(extract(spark, DAYS[4], {1: "A", 2: None}), DAYS[4])
    assert versions(table) == [(1, 1, OPEN_END, "A"), (2, 1, DAYS[2], None), (2, 5, OPEN_END, None), (3, 2, DAYS[2], "P")]


def test_one_pass_over_many_extracts_equals_one_at_a_time(spark, tmp_path):
    held = [{1: "A", 2: "P"}, {1: "A"}, {1: "P", 2: "P"}, {}, {1: "P", 2: "P", 3: None}]
    single, together = AccountVersions(spark, str(tmp_path / "single")), AccountVersions(spark, str(tmp_path / "together"))
    every = extract(spark, DAYS[0], held[0])
    for day, accounts in zip(DAYS, held, strict=True):
        own = extract(spark, day, accounts)
        single.apply(own, day)
        every = every if day == DAYS[0] else every.unionByName(own)
    together.apply(every, DAYS[0], DAYS[-1])
    assert versions(single) == versions(together) and len(versions(single)) == 7


def test_only_unusable_types_with_a_ledger_account_change(spark):
    rows = [("А", "40702"), ("A", " 40702.1 "), (None, "40702"), ("п", "99999"), ("А ", None)]
    accounts = spark.createDataFrame([(i, number, kind, 643, "643", DAYS[0], None) for i, (kind, number) in enumerate(rows)], ACCOUNTS)
    chart = spark.createDataFrame([("40702", "Firms", "П", "A", 4, DAYS[0], OPEN_END)], LEDGER_ACCOUNTS)
    found = {r.account_rk: r.char_type for r in repair_types(accounts, chart).collect()}
    assert found == {0: "А", 1: "П", 2: "П", 3: "п", 4: "А "}
