"""A small hand-made ledger whose expected marts are worked out by hand from the rules.

Everything here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from saldo.sources.schemas import SOURCES

D = dt.date
A, P, LATIN_A = "А", "П", "A"
OPEN = D(2050, 12, 31)


def dec(x):
    return None if x is None else Decimal(str(x))


ACCOUNTS = [
    # account_rk, char_type, currency_rk, start, end
    (1, A, 643, D(2017, 1, 1), OPEN),
    (2, P, 840, D(2017, 1, 1), OPEN),
    (3, A, 978, D(2017, 1, 1), None),
    (4, A, 643, D(2017, 1, 1), D(2018, 1, 1)),
    (4, A, 643, D(2018, 1, 3), OPEN),
    (5, LATIN_A, 643, D(2017, 1, 1), D(2018, 1, 1)),
    (5, P, 643, D(2018, 1, 2), OPEN),
    (6, A, 826, D(2017, 1, 1), D(2018, 1, 1)),
    (6, P, 826, D(2018, 1, 2), OPEN),
]

RATES = [
    # currency_rk, reduced_course, start, end
    (840, "57.6", D(2017, 12, 30), D(2018, 1, 1)),
    (840, "58.12345677", D(2018, 1, 2), D(2018, 1, 2)),
    (978, "68.5", D(2017, 12, 1), None),
    (826, "77", D(2017, 12, 31), D(2018, 1, 2)),
    (826, None, D(2018, 1, 3), OPEN),
]

SNAPSHOT = [
    (D(2017, 12, 31), 1, 643, 1000),
    (D(2017, 12, 31), 2, 840, 100),
    (D(2017, 12, 31), 3, 978, 10),
    (D(2017, 12, 31), 4, 643, 500),
    (D(2017, 12, 31), 5, 643, 70),
    (D(2017, 12, 31), 6, 826, None),
]

POSTINGS = [
    (D(2018, 1, 1), 2, 1, "7.5", "432"),
    (D(2018, 1, 1), 2, 1, "7.5", "432"),
    (D(2018, 1, 1), 3, 4, "2", "137"),
    (D(2018, 1, 1), 5, 6, "77", "1"),
    (D(2018, 1, 2), 2, 9, "0.5", "29"),
    (D(2018, 1, 2), 1, 4, "40", "40"),
    (D(2018, 1, 2), 5, 6, "154", "2"),
    (D(2018, 1, 3), 1, 1, "25", "25"),
    (D(2018, 1, 3), 4, 2, "58", "1"),
    (D(2018, 1, 3), 6, None, "3", "3"),
    (D(2018, 1, 3), 5, 9, "8", None),
    (D(2018, 1, 3), 5, 9, "-8", "0"),
]

EXPECTED_TURNOVER = [
    (D(2018, 1, 1), 1, 0, 0, 864, 864),
    (D(2018, 1, 1), 2, 15, 864, 0, 0),
    (D(2018, 1, 1), 3, 2, 137, 0, 0),
    (D(2018, 1, 1), 4, 0, 0, 137, 137),
    (D(2018, 1, 1), 5, 77, 77, 0, 0),
    (D(2018, 1, 1), 6, 0, 0, 1, 77),
    (D(2018, 1, 2), 1, 40, 40, 0, 0),
    (D(2018, 1, 2), 2, "0.5", "29.06172839", 0, 0),
    (D(2018, 1, 2), 4, 0, 0, 40, 40),
    (D(2018, 1, 2), 5, 154, 154, 0, 0),
    (D(2018, 1, 2), 6, 0, 0, 2, 154),
    (D(2018, 1, 2), 9, 0, 0, 29, 29),
    (D(2018, 1, 3), 1, 25, 25, 25, 25),
    (D(2018, 1, 3), 2, 0, 0, 1, "58.12345677"),
    (D(2018, 1, 3), 4, 58, 58, 0, 0),
    (D(2018, 1, 3), 6, 3, 3, 0, 0),
]

EXPECTED_BALANCE = [
    (D(2017, 12, 31), 1, 1000, 1000),
    (D(2017, 12, 31), 2, 100, 5760),
    (D(2017, 12, 31), 3, 10, 10),
    (D(2017, 12, 31), 4, 500, 500),
    (D(2017, 12, 31), 5, 70, 70),
    (D(2017, 12, 31), 6, None, None),
    (D(2018, 1, 1), 1, 1864, 1864),
    (D(2018, 1, 1), 2, 115, 6624),
    (D(2018, 1, 1), 4, 637, 637),
    (D(2018, 1, 1), 5, None, None),
    (D(2018, 1, 1), 6, 1, 77),
    (D(2018, 1, 2), 1, 1824, 1824),
    (D(2018, 1, 2), 2, "115.5", "6653.06172839"),
    (D(2018, 1, 2), 5, 154, 154),
    (D(2018, 1, 2), 6, -1, -77),
    (D(2018, 1, 3), 1, 1824, 1824),
    (D(2018, 1, 3), 2, "114.5", "6594.93827162"),
    (D(2018, 1, 3), 4, -58, -58),
    (D(2018, 1, 3), 5, 154, 154),
    (D(2018, 1, 3), 6, 2, -74),
]


def write_ledger(spark, root, accounts=ACCOUNTS, rates=RATES, snapshot=SNAPSHOT, postings=POSTINGS):
    """Write the ledger tables under root as <name>.parquet with the declared schemas."""
    tables = {
        "md_account_d": [(k, None, t, c, None, s, e) for k, t, c, s, e in accounts],
        "md_exchange_rate_d": [(c, dec(r), s, e, str(c)) for c, r, s, e in rates],
        "ft_balance_f": [(d, k, c, dec(b)) for d, k, c, b in snapshot],
        "ft_posting_f": [(d, c, b, dec(ca), dec(da)) for d, c, b, ca, da in postings],
        "md_currency_d": [],
        "md_ledger_account_s": [],
        "load_log": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SOURCES[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def as_rows(rows):
    """Normalise expected rows: amounts to Decimal with scale 8."""
    q = Decimal("0.00000001")
    return sorted(tuple(dec(v).quantize(q) if isinstance(v, (int, str)) and i >= 2 else v for i, v in enumerate(r)) for r in rows)


def collected(df):
    return sorted(tuple(r) for r in df.collect())
